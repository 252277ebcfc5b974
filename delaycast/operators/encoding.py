"""Category encoding: a frequency-ranked vocabulary, its index and indicators.

The vocabulary is fitted with a grouped count. Partial aggregation runs
before the shuffle, so even a carrier holding a third of all rows moves
only one partial count per task. The distinct values are the category
domain, which also sets the indicator width, so they are model state and
are brought to the driver like any fitted model.

Applying the vocabulary needs no join and no shuffle: a value's hash chooses one
of many small literal maps, and indicators are sparse vectors, so a row costs the
same with ten categories as with ten thousand.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class TooFewCategories(ValueError):
    """An indicator encoding needs at least two categories."""


@dataclass(frozen=True)
class Vocabulary:
    """Categories ranked by descending count, ties by ascending code-point order.

    ``labels[i]`` has index ``i``. Values are compared exactly: case and
    surrounding spaces make different categories.
    """

    labels: tuple[str, ...]
    counts: tuple[int, ...]

    @property
    def size(self) -> int:
        return len(self.labels)

    def index_of(self, col: str | Column) -> Column:
        """Index as a double, null for a null or unknown value."""
        c = F.col(col) if isinstance(col, str) else col
        maps: list[dict[str, float]] = [{} for _ in self.labels]
        for i, label in enumerate(self.labels):
            maps[zlib.crc32(label.encode()) % self.size][label] = float(i)
        found = F.from_json(F.lit(json.dumps(maps)), "array<map<string,double>>")
        own = F.get(found, (F.crc32(c.cast("binary")) % self.size).cast("int"))
        return F.when(c.isNotNull(), F.try_element_at(own, c))

    def to_frame(self, spark: SparkSession, name: str = "UniqueCarrier") -> DataFrame:
        """``name, n_rows, carrier_index, is_dropped_slot`` with one row per category."""
        rows = [
            (label, int(n), i, i == self.size - 1)
            for i, (label, n) in enumerate(zip(self.labels, self.counts))
        ]
        return spark.createDataFrame(
            rows, f"{name} string, n_rows bigint, carrier_index int, is_dropped_slot boolean"
        )


def vocabulary_from_counts(counts: list[tuple[str, int]], min_size: int = 2) -> Vocabulary:
    """Rank (value, count) pairs by descending count, ties by code-point order."""
    ranked = sorted(((v, int(n)) for v, n in counts if v is not None and n), key=lambda t: (-t[1], t[0]))
    if len(ranked) < min_size:
        raise TooFewCategories(
            f"{len(ranked)} distinct categor{'y' if len(ranked) == 1 else 'ies'}; "
            f"at least {min_size} are needed"
        )
    return Vocabulary(labels=tuple(v for v, _ in ranked), counts=tuple(n for _, n in ranked))


def fit_vocabulary(df: DataFrame, col: str, min_size: int = 2) -> Vocabulary:
    """Rank the non-null values of ``col`` by count, most frequent first."""
    rows = df.where(F.col(col).isNotNull()).groupBy(col).count().collect()
    return vocabulary_from_counts([(r[col], r["count"]) for r in rows], min_size)


def fit_vocabularies(df: DataFrame, cols: list[str], min_size: int = 2) -> dict[str, Vocabulary]:
    """One vocabulary per column of ``cols`` from a single grouped count.

    Each row's values are stacked as (column, value) pairs and counted
    together, so the table is read once whatever the number of columns.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    counts = (
        df.select(pairs.alias("p"))
        .select("p.column", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .count()
    )
    per_column: dict[str, list[tuple[str, int]]] = {c: [] for c in cols}
    for r in counts.collect():
        per_column[r["column"]].append((r["value"], r["count"]))
    return {c: vocabulary_from_counts(per_column[c], min_size) for c in cols}


def index_category(
    df: DataFrame, col: str, output_col: str | None = None, vocabulary: Vocabulary | None = None
) -> tuple[DataFrame, Vocabulary]:
    """Add the frequency rank of ``col`` (0.0 for the most frequent) as ``output_col``.

    The vocabulary is fitted on ``df`` unless one is given; a null or unknown
    value gets a null index. Returns the table and the vocabulary.
    """
    vocab = vocabulary if vocabulary is not None else fit_vocabulary(df, col)
    return df.withColumn(output_col or f"{col}Index", vocab.index_of(col)), vocab


def one_hot(df: DataFrame, index_col: str, vocabulary: Vocabulary, output_col: str) -> DataFrame:
    """Add the indicators of the category index ``index_col`` as a sparse vector of K-1 slots.

    The slot of the index is 1; index K-1 has none. A null index (unknown
    category) gives a null vector.
    """
    # The number of categories is given with the column, so that fitting reads no rows.
    categories = {"ml_attr": {"type": "nominal", "name": index_col, "num_vals": vocabulary.size}}
    known = df.withMetadata(index_col, categories)
    encoder = OneHotEncoder(inputCol=index_col, outputCol=output_col, dropLast=True)
    return encoder.fit(known).transform(known)


def encode_categories(df: DataFrame, cols: list[str]) -> tuple[DataFrame, dict[str, Vocabulary]]:
    """Fit and apply index and indicators for each of ``cols`` as one unit.

    Adds ``{col}Index`` and ``{col}_vector`` per column. All vocabularies
    come from one grouped count; applying them is a projection.
    """
    vocabs = fit_vocabularies(df, cols)
    encoded = df.select("*", *[vocabs[c].index_of(c).alias(f"{c}Index") for c in cols])
    for c in cols:
        encoded = one_hot(encoded, f"{c}Index", vocabs[c], f"{c}_vector")
    return encoded, vocabs
