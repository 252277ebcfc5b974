"""Score text quality by how well it compresses against good and against bad text.

Two zstandard dictionaries hold labelled good and labelled bad text. A text that
resembles one of them compresses better with it, and the difference of the two
compressed sizes per byte, put through a fitted logistic curve, is the probability
that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.settle import settle

#: Labelled documents of each kind that a model is fitted on, with their whole texts.
SAMPLE_ROWS = 3000
#: Size of a dictionary and longest piece of a line in it; compression level, and bytes compressed at a time.
DICTIONARY_BYTES, PIECE, LEVEL, CHUNK = 768 * 1024, 512, 6, 2048
#: Chunks that go through one dictionary before the other one's turn.
CHUNKS = 512


class Compressors:
    """Compressed-size differences of texts between a bad and a good dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = (
            zstandard.ZstdCompressor(level=LEVEL, write_checksum=False, write_content_size=False, dict_data=data)
            for data in (self._ready(good), self._ready(bad))
        )

    @staticmethod
    def _ready(content: bytes) -> zstandard.ZstdCompressionDict:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        return data

    def differences(self, texts: Iterable[str]) -> np.ndarray:
        """Bytes that the good dictionary saves over the bad one, per byte of each whole text.

        Texts are compressed in chunks, so that they are held against the
        dictionaries and not against their own beginning. Many chunks go through one
        dictionary before the other takes its place in the processor's cache.
        """
        saved, sizes = [], []

        def chunks() -> Iterator[tuple[int, bytes]]:
            for i, text in enumerate(texts):
                data = text.encode("utf-8", "replace")
                saved.append(0)
                sizes.append(len(data))
                for at in range(0, len(data), CHUNK):
                    yield i, data[at : at + CHUNK]

        rest = chunks()
        while some := list(islice(rest, CHUNKS)):
            bad = [len(self.bad.compress(part)) for _, part in some]
            good = [len(self.good.compress(part)) for _, part in some]
            for (i, _), with_bad, with_good in zip(some, bad, good):
                saved[i] += with_bad - with_good
        return np.array(saved, float) / np.maximum(sizes, 1)


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents and the logistic curve from a size difference to a probability."""

    good: bytes
    bad: bytes
    intercept: float
    slope: float

    def probability(self, difference: np.ndarray | float) -> np.ndarray | float:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * difference, -50, 50)))


def logistic(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the weighted logistic curve, slightly held back from infinite slopes."""
    scale = x.std() or 1.0
    design, beta = np.column_stack([np.ones_like(x), x / scale]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (label - p)) - 1e-2 * beta
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1] / scale)


def _dictionaries(texts: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the good and the bad dictionary: lines that only texts of this label have.

    If there are more than a dictionary holds, hashes of the lines choose among
    them, so each line of each text has the same chance wherever it stands.
    """
    line = F.explode(F.regexp_extract_all("text", F.lit(f"[^\\n]{{1,{PIECE}}}"), F.lit(0)))
    lines = (
        texts.select("label", line.alias("line")).groupBy("line").agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other").select("label", "line", F.xxhash64("line").alias("order"))
    )
    sizes = dict(lines.groupBy("label").agg(F.sum(F.octet_length("line") + 1)).collect())
    chance = F.shiftrightunsigned("order", 11) / float(1 << 53)
    share = {label: DICTIONARY_BYTES / size for label, size in sizes.items()}
    kept = lines.where(chance < F.when(F.col("label") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))).collect()
    kept.sort(key=lambda row: (row["order"], row["line"]))
    good, bad = ("\n".join(r["line"] for r in kept if r["label"] == label).encode("utf-8", "replace") for label in (1, 0))
    return good or b"\n" * 8, bad or b"\n" * 8


def _differences(texts: DataFrame, good: bytes, bad: bytes) -> pd.DataFrame:
    """``label`` and ``difference`` of each text."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = Compressors(good, bad)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "difference": compressors.differences(batch["text"])})

    return texts.select("label", "text").mapInPandas(compare, "label int, difference double").toPandas()


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model on labelled documents: ``labels`` holds ``key`` and ``label``, 1 good and 0 bad.

    The texts are those of at most ``rows`` documents of each label, chosen by hashes
    of their keys, and count whole. One half fills the dictionaries and the other
    fits the curve, where only numbers reach the driver. The share of good
    ones comes from all labels. Without texts of both labels every text gets that
    share as its probability, and without any labels one half.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    counts = dict(marked.groupBy("label").count().collect())
    order = F.xxhash64(F.lit(7), F.col("key"))
    chosen = marked.where("label = 1").orderBy(order, "key").limit(rows).union(
        marked.where("label = 0").orderBy(order, "key").limit(rows))
    texts = settle(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "key").where("text is not null")
        .select("label", "text", (F.pmod(F.xxhash64(F.lit(8), F.col("key")), F.lit(2)) == 0).alias("fills"))
    )
    good, bad = _dictionaries(texts.where("fills"))
    found = _differences(texts.where("not fills"), good, bad)
    if found["label"].nunique() < 2:  # so few texts that one half lacks a label
        found = _differences(texts, good, bad)
    total = sum(counts.values())
    good_share, sizes = counts.get(1, 0) / total if total else 0.5, found["label"].value_counts()
    if len(sizes) < 2:
        return QualityModel(good, bad, float(np.log((good_share + 1e-3) / (1 - good_share + 1e-3))), 0.0)
    target = found["label"].to_numpy(float)
    weight = np.where(target == 1, good_share / sizes[1], (1 - good_share) / sizes[0]) * len(found)
    return QualityModel(good, bad, *logistic(found["difference"].to_numpy(), target, weight))


def _score(model: QualityModel, texts: Iterable[str | None]) -> np.ndarray:
    return model.probability(Compressors(model.good, model.bad).differences(text or "" for text in texts))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every document, from its whole text.

    Null texts are scored as empty ones, and get the curve's value at no difference.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "score": _score(model, batch["text"])})

    return rows.mapInPandas(score, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, model: QualityModel, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _score(model, batch.column(place).to_pylist())
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(keep, docs.schema)
