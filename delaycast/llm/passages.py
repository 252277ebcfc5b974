"""Remove passages that repeat across a corpus, by runs of consecutive sentences.

From every sentence of every document a run of several consecutive sentences starts,
just long enough to tell a repeated passage from a chance match. Equal runs are found
by their hashes across all documents. Sentences that lie in a run seen before are
removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.settle import settle

SPACE = " \t\n\r\f\x0b"
#: What ends a sentence: a mark and white space, or a line break, with the white space that follows.
END = re.compile(r"(?:[.!?][\x20\x09-\x0D]|\n)[\x20\x09-\x0D]*")
#: Fewest sentences and characters of a run.
SENTENCES, CHARACTERS = 2, 80


def sentences(text: str) -> list[str]:
    """The sentences with the white space that follows them; joined they give the text again."""
    ends = [m.end() for m in END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def runs(text: str, run: int = SENTENCES, least: int = CHARACTERS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First sentence, the sentence after the last, and hash of each run, in the order of the text.

    A run ends as soon as it has ``run`` sentences and ``least`` characters. White
    space around sentences doesn't count.
    """
    parts = [s.strip(SPACE) for s in sentences(text)]
    filled = np.concatenate([[0], np.cumsum([len(s) for s in parts])])
    starts = np.arange(len(parts))
    ends = np.maximum(np.searchsorted(filled, filled[:-1] + least), starts + run)
    starts, ends = starts[ends <= len(parts)], ends[ends <= len(parts)]
    digests = b"".join([xxhash.xxh3_64_digest(s) for s in parts]) if len(starts) else b""
    hashes = [xxhash.xxh3_64_intdigest(digests[8 * a : 8 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
    return starts, ends, np.array(hashes, np.uint64).view(np.int64)


def repeated_runs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", run: int = SENTENCES, least: int = CHARACTERS
) -> DataFrame:
    """``key``, ``start`` and ``end`` (sentence numbers from 0) of each run that is not the first of its kind.

    The first is the one with the smallest key, then the smallest start.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                starts, ends, hashes = runs(batch.column("text")[row].as_py(), run, least)
                again = np.ones(len(hashes), bool)
                again[np.unique(hashes, return_index=True)[1]] = False
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(np.full(len(starts), row))), pa.array(starts, pa.int32()),
                     pa.array(ends, pa.int32()), pa.array(hashes), pa.array(again)], ["key", "start", "end", "hash", "again"])

    kind = rows.schema["key"].dataType.simpleString()
    found = settle(rows.mapInArrow(hashed, f"key {kind}, start int, end int, hash bigint, again boolean"))
    once = found.where("not again")
    firsts = settle(
        once.groupBy("hash").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    later = once.join(firsts, "hash").where("key != first")
    return found.where("again").select("key", "start", "end").union(later.select("key", "start", "end"))


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", run: int = SENTENCES, least: int = CHARACTERS
) -> DataFrame:
    """``key``, ``text`` without its repeated sentences, and ``removed``, their number.

    One row per document. Null texts become empty. A document whose every sentence
    was seen before ends up empty. What is left of a repeated passage is shorter than
    a run: the sentences cut at its edges, and its last ones if they are too few for
    a run of their own. Keys are unique and not null.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = (
        repeated_runs(docs, key, text, run, least)
        .groupBy("key").agg(F.collect_list(F.array("start", "end")).alias("spans")).withColumnRenamed("key", "of")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 256) for at in range(0, whole.num_rows, 256)):
                texts, removed = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int32)
                for row, gone in enumerate(batch.column("spans")):
                    if gone.is_valid:
                        parts = sentences(texts[row])
                        kept = np.ones(len(parts), bool)
                        for start, end in gone.as_py():
                            kept[start:end] = False
                        texts[row], removed[row] = "".join([s for s, k in zip(parts, kept) if k]), (~kept).sum()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array(texts, pa.string()), pa.array(removed)], ["key", "text", "removed"])

    kind = rows.schema["key"].dataType.simpleString()
    return (
        rows.join(spans, F.col("key") == F.col("of"), "left").select("key", "text", "spans")
        .mapInArrow(cut, f"key {kind}, text string, removed int")
        .select(F.col("key").alias(key), F.col("text").alias(text), "removed")
    )
