"""Pack tokenised documents into sequences of fixed capacity with hierarchical best fit.

Documents are tokenised where they lie; from there on only piece lengths move.
Groups of pieces are packed best fit, nearly full sequences are closed, and the
underfull ones go as single items into the next round, in as many groups as they
need. That ends with one group, or once a round leaves most of its items: such
lengths don't fill a sequence in any group, so their sequences stay as they are.
No group ever grows with the corpus.
"""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.settle import settle

CAPACITY = 4096
#: Items of one group on average, tokens that a closed sequence may lack, and the share of its items that
#: a round may leave for another one to follow.
GROUP_ITEMS, SLACK, MOST_LEFT = 8192, 8, 0.75
#: Words that a task keeps the ids of, and the longest that it keeps.
KEPT, KEPT_LENGTH = 1_000_000, 60
#: A mark between a word and white space, which the vocabulary splits off. That holds after letters that are in
#: normal form and stay one letter in lower case, as these do; other words keep their marks.
LAST_MARK = re.compile(r"[.,](?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ][.,])(?=\s|\Z)")
#: Characters that Python takes for white space and the tokenizer doesn't, and what must keep its case:
#: letters that Python lower-cases otherwise, and special tokens.
UNSPLIT, CASED = "\x1c\x1d\x1e\x1f", ("\u03a3", "\u0130", "<|")

_tokenizers: dict = {}
_words: dict[str, dict[str, bytes]] = {}


def _tokenizer(path: str):
    if path not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        _tokenizers[path] = Tokenizer.from_file(path)
    return _tokenizers[path]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _plain_words(text: str) -> list[str]:
    """Pieces of the text that have, one after the other, the ids that the text has."""
    if any(c in text for c in UNSPLIT):
        return [text]
    if not any(c in text for c in CASED):
        text = text.lower()
    return LAST_MARK.sub(r" \g<0>", text).split()


def encode(texts: list[str], path: str) -> list[bytes]:
    """Each text's token ids as little-endian 32-bit numbers.

    The vocabulary knows no case and never joins characters across white space, so
    a text's ids are those of its words, and words seen before need no second look.
    """
    tokenizer, known = _tokenizer(path), _words.setdefault(path, {})
    split = [_plain_words(text) for text in texts]
    found = [list(map(known.get, words)) for words in split]
    new = list({w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None})
    added = dict(zip(new, (_packed(e.ids) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False))))
    out = [
        b"".join([added[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids)
        for words, ids in zip(split, found)
    ]
    if len(known) < KEPT:
        known.update((w, i) for w, i in added.items() if len(w) <= KEPT_LENGTH)
    return out


def token_pieces(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
    end: int = 1, capacity: int = CAPACITY, with_ids: bool = False,
) -> DataFrame:
    """The pieces of every document: its token ids and the id ``end``, cut after each ``capacity`` ids.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids_crc32`` (of the little-endian 32-bit ids), and the ``ids`` if asked for.
    ``tokenizer`` is the path of a tokenizer file. Null texts are empty: one piece
    of the end id alone.
    """
    names = ["key", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
    types = pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    last, step = _packed([end]), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                of, out = [], []
                for row, ids in enumerate(encode(batch.column("text").to_pylist(), tokenizer)):
                    ids += last
                    for piece, begin in enumerate(range(0, len(ids), step)):
                        part = ids[begin : begin + step]
                        of.append(row)
                        out.append((piece, begin // 4, len(part) // 4, zlib.crc32(part), part))
                columns = [batch.column("key").take(pa.array(of)), *(pa.array(x, t) for x, t in zip(zip(*out), types))]
                yield pa.RecordBatch.from_arrays(columns[: len(names)], names)

    schema = f"key {rows.schema['key'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return rows.mapInArrow(cut, schema + ", ids binary" * with_ids).withColumnRenamed("key", key)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that has room."""
    bins, open_bins, room = [], [[] for _ in range(capacity + 1)], 0
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length = lengths[item]
        if fits := room >> length:
            left = length + (fits & -fits).bit_length() - 1
            number = open_bins[left].pop()
            if not open_bins[left]:
                room ^= 1 << left
            bins[number].append(item)
        else:
            left, number = capacity, len(bins)
            bins.append([item])
        left -= length
        open_bins[left].append(number)
        room |= 1 << left
    return bins


def _pack_groups(items: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Items packed within each of ``groups`` groups, a row for each bin."""

    def pack(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        bins = best_fit(sizes, capacity)
        ends = [list(accumulate(sizes[item] for item in items_of_bin)) for items_of_bin in bins]
        order = np.concatenate(bins)
        before = np.concatenate(ends) - np.array(sizes)[order]
        # the members move as Arrow data: as Python objects they would take many times the memory
        members = table.column("members").combine_chunks().take(pa.array(order))
        counts = pc.list_value_length(members).to_numpy()
        piece, offset = members.flatten().flatten()
        piece = pa.StructArray.from_arrays(piece.flatten(), [f.name for f in piece.type])
        member = pa.StructArray.from_arrays([piece, pc.add(offset, pa.array(np.repeat(before, counts)))], ["piece", "offset"])
        until = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, bins)])]
        inside = pa.ListArray.from_arrays(pa.array(until, pa.int32()), member, pa.list_(pa.field("element", member.type)))
        return pa.table([pa.array([end[-1] for end in ends], pa.int64()), inside], ["size", "members"])

    members = items.schema["members"].dataType.simpleString()
    return (
        items.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        .groupBy("group").applyInArrow(pack, f"size bigint, members {members}")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a packed sequence.

    Takes rows with a ``length`` from 1 to ``capacity``; equal rows are packed each
    on its own. Sequences have no gaps and hold at most ``capacity`` tokens, so a
    row of the packing never has more than ``capacity`` members. Sequence ids are
    unique within a result, and have no other meaning. No rows give no rows.
    """
    pieces = settle(pieces)
    item = F.array(F.struct(F.struct(*pieces.columns).alias("piece"), F.lit(0).cast("bigint").alias("offset")))
    items = pieces.select(F.col("length").alias("size"), item.alias("members"))
    done, items = [items.where(F.col("size") == capacity)], items.where(F.col("size") < capacity)
    left = items.count()
    while left:
        groups = math.ceil(left / GROUP_ITEMS)
        bins = settle(_pack_groups(items, groups, capacity))
        full = F.col("size") >= capacity - SLACK
        items = bins.where(~full)
        before, left = left, items.count() if groups > 1 else 0
        if left > MOST_LEFT * before:
            left = 0
        done.append(bins.where(full) if left else bins)
    bins = done[0]
    for more in done[1:]:
        bins = bins.union(more)
    return (
        bins.withColumn("sequence_id", F.monotonically_increasing_id())
        .select("sequence_id", F.explode("members").alias("member"))
        .select("member.piece.*", "sequence_id", "member.offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Every document's pieces and their places in as few sequences as best fit finds.

    Takes the options of :func:`token_pieces`.
    """
    capacity = options.get("capacity", CAPACITY)
    return pack_pieces(token_pieces(docs, tokenizer, key, text, **options), capacity)
