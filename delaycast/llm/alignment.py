"""Align the tokens that two tokenizers cut a text into.

Both tokenizers read the text after a space. Where a token of each ends at the same
byte, the text is cut into groups, and every token of one tokenizer in a group is linked
to every token of the other. How many documents link two token ids then tells which
pairs belong together.

Spans of characters or bytes that the tokenizers report are coarse cuts: tokens that
end inside a character, such as bytes of a rare letter, get their ends from their own
bytes. Neither vocabulary joins a word to a space, line break, full stop or comma after it, so
texts are tokenised in such chunks, and a chunk seen before needs no second look.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.settle import settle

#: A chunk starts with the space or line break between two words; other white space stays inside. A full stop or comma
#: between a Latin letter and the next chunk is one of its own.
_LETTER = "[a-zA-ZÀ-ÖØ-öø-ɏ]"
CHUNK = re.compile(
    rf"(?<={_LETTER})[.,](?=[ \n]\S|\Z)|.\s*(?:[^\s.,]+|(?<!{_LETTER})[.,]|[.,](?![ \n]\S|\Z))*(?:\s\s+\S*|[^\S \n]\S*|\s+\Z)*", re.DOTALL)
#: Chunks and links that a task keeps, documents tokenised at a time, and pairs of ids in a block of documents.
KEPT_CHUNKS, KEPT_LINKS, SLICE, BLOCK_PAIRS = 600_000, 8_000_000, 64, 2_000_000
#: New words that are tokenised as one text.
RUN_WORDS = 512
SPACE_MARK = "▁"


def byte_characters() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Printable ones stand for themselves; the others follow in order from 256.
    """
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _put(array: np.ndarray, at: int, values) -> np.ndarray:
    """``array`` with ``values`` from ``at`` on, enlarged if need be."""
    until = at + len(values)
    if until > len(array):
        array = np.concatenate([array, np.empty((max(until, len(array)), *array.shape[1:]), array.dtype)])
    if until > at:
        array[at:until] = values
    return array


class Aligner:
    """Aligned tokens of text chunks, numbered as they appear.

    ``sizes`` holds of each chunk the tokens of both kinds, groups and links, or -1
    throughout if a tokenizer changes its bytes. ``held`` says where its links begin in
    ``pairs`` and how many they are, ``times`` how often each counts.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.one = Tokenizer.from_file(byte_level)
        self.one.encode_special_tokens = True
        self.other = SentencePieceProcessor(model_file=pieces)
        characters = byte_characters()
        self.one_bytes = {
            i: bytes(characters[c] for c in token) for token, i in self.one.get_vocab(with_added_tokens=False).items()}
        self.other_bytes = {i: self._piece_bytes(self.other.id_to_piece(i)) for i in range(self.other.get_piece_size())}
        self.single = {i for i in self.other_bytes if self.other.is_byte(i)}
        #: each id as text, followed by what stands after it: another one of its group and kind, the other kind, or a group
        self.marked = [f"{i}{mark}" for i in range(max(*self.one_bytes, *self.other_bytes) + 1) for mark in ",|;"]
        self.forget()

    def _piece_bytes(self, piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.sizes = np.empty((1024, 4), np.int64)
        self.texts: list[str] = []
        self.held, self.used = np.empty((1024, 2), np.int64), 0
        self.pairs, self.times = np.empty(1024, np.int64), np.empty(1024, np.int64)

    def _one_ends(self, data: bytes, ids: list[int], spans: list[tuple[int, int]]) -> list[int]:
        """The byte after each token, from character offsets where it ends with a character."""
        if data.isascii():
            return [end for _, end in spans]
        at = np.flatnonzero(np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)).tolist()
        ends, last, begins = [], 0, [begin for begin, _ in spans[1:]]
        for token, (_, end), after in zip(ids, spans, [*begins, len(at) - 1]):
            last = last + len(self.one_bytes[token]) if after < end else at[end]
            ends.append(last)
        return ends

    def _other_ends(self, ids: list[int], spans: list[tuple[int, int]], before: int) -> list[int]:
        """The byte after each piece, from its span unless it is one byte of a character; the spans start at ``before``."""
        if self.single.isdisjoint(ids):
            return [end - before for _, end in spans]
        ends, last = [], 0
        for piece, (_, end) in zip(ids, spans):
            last = last + 1 if piece in self.single else end - before
            ends.append(last)
        return ends

    def _tokens(self, texts: list[str]) -> list[tuple[list[int], list[int], list[int], list[int]] | None]:
        """Ids and ends of both kinds of token in each text, or None if a tokenizer changes its bytes."""
        encodings = self.one.encode_batch(texts, add_special_tokens=False)
        # the second tokenizer puts a space before what it reads: in place of the text's own, or to be left out
        # again together with a line break, which keeps it from the text
        spaced = [t[0] == " " for t in texts]
        others = self.other.encode([t[1:] if s else "\n" + t for t, s in zip(texts, spaced)],
                                   num_threads=1, return_type="offset_mapping", return_bytes=True)
        found = []
        for text, space, encoding, other in zip(texts, spaced, encodings, others):
            data, ids, pieces, spans = text.encode("utf-8", "replace"), encoding.ids, other["ids"], other["offsets"]
            if not space:
                pieces, spans = pieces[2:], spans[2:]
            same = all(b"".join(map(held.__getitem__, tokens)) == data
                       for held, tokens in ((self.one_bytes, ids), (self.other_bytes, pieces)))
            found.append((ids, self._one_ends(data, ids, encoding.offsets), pieces,
                          self._other_ends(pieces, spans, -1 if space else 1)) if same else None)
        return found

    def learn(self, chunks: list[str]) -> None:
        """Tokenise and align new chunks, all of them at once as if they were one text.

        Words of letters alone are tokenised in runs, the words of a changed run and other chunks one by one.
        """
        words = [i for i, c in enumerate(chunks) if c[0] == " " and c[1:].isalpha()]
        runs = [words[at : at + RUN_WORDS] for at in range(0, len(words), RUN_WORDS)]
        read = list(zip(runs, self._tokens(["".join([chunks[i] for i in run]) for run in runs])))
        done = {i for run, tokens in read if tokens for i in run}
        single = [i for i in range(len(chunks)) if i not in done]
        read += zip([[i] for i in single], self._tokens([chunks[i] for i in single]))
        counts = np.zeros((len(chunks), 4), np.int64)
        counts[[i for (i, *_), tokens in read if not tokens]] = -1
        read = [r for r in read if r[1]]
        fine = np.array([i for run, _ in read for i in run], np.int64)
        until = np.cumsum([len(chunks[i].encode("utf-8", "replace")) for i in fine.tolist()], dtype=np.int64)
        before = np.append(0, until)[np.cumsum([0, *(len(run) for run, _ in read)])[:-1]]
        one, end, other, other_end = (np.array(list(chain.from_iterable(r[1][k] for r in read)), np.int64) for k in range(4))
        end += np.repeat(before, [len(r[1][0]) for r in read])
        other_end += np.repeat(before, [len(r[1][2]) for r in read])
        counts[fine, 0] = np.diff(np.searchsorted(end, until, "right"), prepend=0)
        counts[fine, 1] = np.diff(np.searchsorted(other_end, until, "right"), prepend=0)
        cuts = np.intersect1d(end, other_end, assume_unique=True)
        group, other_group = np.searchsorted(cuts, end), np.searchsorted(cuts, other_end)
        last = np.searchsorted(cuts, until, "right")
        counts[fine, 2] = np.diff(last, prepend=0)
        links = np.bincount(group, minlength=len(cuts)) * np.bincount(other_group, minlength=len(cuts))
        counts[fine, 3] = np.diff(np.append(0, np.cumsum(links))[last], prepend=0)

        side = np.concatenate([2 * group, 2 * other_group + 1])
        order = np.argsort(side, kind="stable")
        side, token = side[order], np.concatenate([one, other])[order]
        mark = np.where(np.diff(side, append=-1) == 0, 0, 1 + side % 2)
        shown = list(map(self.marked.__getitem__, (3 * token + mark).tolist()))
        texts, begin = [""] * len(chunks), 0
        for number, size in zip(fine.tolist(), (counts[fine, 0] + counts[fine, 1]).tolist()):
            texts[number] = "".join(shown[begin : begin + size])
            begin += size
        self.texts += texts

        # a group links its distinct ids, as often as both occur in it
        left, often = np.unique(group << 32 | one, return_counts=True)
        right, other_often = np.unique(other_group << 32 | other, return_counts=True)
        partners = np.bincount(right >> 32, minlength=len(cuts))
        repeat = partners[left >> 32]
        first = (np.cumsum(partners) - partners)[left >> 32] - np.cumsum(repeat) + repeat
        at, with_ = np.repeat(np.arange(len(left)), repeat), np.arange(repeat.sum()) + np.repeat(first, repeat)
        pairs = (left[at] & 0xFFFFFFFF) << 32 | right[with_] & 0xFFFFFFFF
        place = np.append(0, np.searchsorted(left[at] >> 32, last))
        held = np.zeros((len(chunks), 2), np.int64)
        held[fine] = np.column_stack([self.used + place[:-1], np.diff(place)])

        number = len(self.texts) - len(chunks)
        self.sizes = _put(self.sizes, number, counts)
        self.held = _put(self.held, number, held)
        self.pairs = _put(self.pairs, self.used, pairs)
        self.times = _put(self.times, self.used, often[at] * other_often[with_])
        self.used += len(pairs)

    def align(self, texts: list[str | None]) -> Iterator[tuple[tuple[int, ...], str, np.ndarray, np.ndarray]]:
        """Of each text the sizes, the digest of its groups, its distinct links and how often each occurs."""
        if len(self.texts) > KEPT_CHUNKS or self.used > KEPT_LINKS:
            self.forget()
        split = [list(map(self.known.__getitem__, CHUNK.findall(" " + text))) if text else [] for text in texts]
        if new := len(self.known) - len(self.texts):
            self.learn(list(islice(reversed(self.known), new))[::-1])
        for numbers in split:
            distinct, often = np.unique(np.array(numbers, np.int64), return_counts=True)
            sizes = self.sizes[distinct]
            if not numbers or sizes.min() < 0:
                yield (0, 0, 0, 0), "", np.empty(0, np.int64), np.empty(0, np.int64)
                continue
            digest = sha256("".join(map(self.texts.__getitem__, numbers))[:-1].encode()).hexdigest()
            begin, length = self.held[distinct].T
            at = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
            pairs, place = np.unique(self.pairs[at], return_inverse=True)
            times = np.bincount(place, self.times[at] * np.repeat(often, length), len(pairs)).astype(np.int64)
            yield tuple((often @ sizes).tolist()), digest, pairs, times


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of this Python worker, which its tasks share."""
    if (byte_level, pieces) not in _aligners:
        _aligners[byte_level, pieces] = Aligner(byte_level, pieces)
    return _aligners[byte_level, pieces]


#: What is known of a document without the others.
DOCUMENT = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]


def _aligned(rows: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Documents with their links, and after each block of them a row with its distinct links and their documents.

    In a document's row ``links`` are places in the block's row, and ``times`` how
    often each occurs; in the block's row they are pairs of ids and numbers of documents.
    """
    kind = rows.schema["key"].dataType.simpleString()
    names = ["key", *(name for name, _ in DOCUMENT), "block", "whole", "links", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        keys, found, size, block = [], [], 0, TaskContext.get().partitionId() << 32

        def finished() -> pa.RecordBatch:
            pairs, place = np.unique(np.concatenate([f[2] for f in found]), return_inverse=True)
            places = np.split(place.astype(np.int32), np.cumsum([len(f[2]) for f in found])[:-1])
            columns = [pa.concat_arrays([*keys, pa.nulls(1, keys[0].type)])]
            values = zip(*(f[0] for f in found))
            columns += [pa.array([*v, None], t) for v, (_, t) in zip([*values, [f[1] for f in found]], DOCUMENT)]
            links = [p.tobytes() for p in places] + [pairs.tobytes()]
            times = [f[3].tobytes() for f in found] + [np.bincount(place, minlength=len(pairs)).tobytes()]
            whole = [False] * len(found) + [True]
            columns += [pa.array([block] * len(whole), pa.int64()), pa.array(whole), pa.array(links, pa.binary()), pa.array(times, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                keys.append(part.column("key"))
                for result in aligner.align(part.column("text").to_pylist()):
                    found.append(result)
                    size += len(result[2])
                if size >= BLOCK_PAIRS:
                    yield finished()
                    keys, found, size, block = [], [], 0, block + 1
        if found:
            yield finished()

    return rows.mapInArrow(align, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                                  "block bigint, whole boolean, links binary, times binary")


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """The links of each block as rows: their place in the block, both ids and the number of documents."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, links, times in zip(*(batch.column(c) for c in ("block", "links", "times"))):
                pairs, documents = (np.frombuffer(x.as_buffer(), np.int64) for x in (links, times))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), block.as_py())), pa.array(np.arange(len(pairs), dtype=np.int32)),
                     pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(documents)],
                    ["block", "place", "a", "b", "documents"])

    return blocks.select("block", "links", "times").mapInArrow(unpack, "block bigint, place int, a int, b int, documents bigint")


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match in each document.

    ``byte_level`` is the file of a byte-level tokenizer (A), ``pieces`` that of a
    sentencepiece model with byte fallback (B). Returns per document ``key``,
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links that more
    documents hold than any other of their A id, or as many), ``count_sum`` (documents
    that hold each link, summed over links) and ``groups_sha256``, a digest of all groups.

    Null and empty texts have no tokens, nor have texts that a tokenizer changes;
    their numbers are 0 and the digest is empty. Repeated rows count as documents of
    their own. No input gives no rows.

    A block of documents counts its links before they are shuffled and gets back the
    totals of only these, so a link that every document holds costs a row per block.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    aligned = settle(_aligned(rows, byte_level, pieces))
    found = settle(_block_pairs(aligned.where("whole")))
    totals = found.groupBy("a", "b").agg(F.sum("documents").alias("total"))
    highest = totals.groupBy(F.col("a").alias("of")).agg(F.max("total").alias("most"))
    totals = totals.join(highest, F.col("a") == F.col("of")).select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))
    counts = found.join(totals, ["a", "b"]).select("block", "place", "total", "best")
    columns = ["key", *(name for name, _ in DOCUMENT), "n_best", "count_sum"]

    def weigh(block: pa.Table, counted: pa.Table) -> pa.Table:
        counted = counted.sort_by("place")
        total, best = (counted.column(c).to_numpy() for c in ("total", "best"))
        sums = []
        for links, times in zip(block.column("links"), block.column("times")):
            place, often = np.frombuffer(links.as_buffer(), np.int32), np.frombuffer(times.as_buffer(), np.int64)
            sums.append((int(often[best[place]].sum()), int((often * total[place]).sum())))
        return block.select(columns[:-2]).append_column("n_best", pa.array([s[0] for s in sums], pa.int64())).append_column(
            "count_sum", pa.array([s[1] for s in sums], pa.int64()))

    kind = rows.schema["key"].dataType.simpleString()
    documents = aligned.where("not whole").drop("whole")
    return (
        documents.groupBy("block").cogroup(counts.groupBy("block"))
        .applyInArrow(weigh, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                             "n_best bigint, count_sum bigint")
        .select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )
