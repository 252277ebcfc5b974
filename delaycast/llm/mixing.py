"""Mix sources to target weights by repeating documents.

Each source gets a target number of words. Its repetition rate is the target
over its own words: every document is taken ``floor(rate)`` times, and once more
with a probability equal to the fraction, decided by a seeded hash of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words of each source, from rows of ``source`` and ``size``.

    Sources in order of their code points, null last, take the weights in turn
    and share ``share`` times all words by weight. No target exceeds ``most``
    times its source's words; what is over goes to the others by weight. In the
    order of ``limit / weight`` the full sources come first, so running sums give
    the level at which the rest is shared. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .select("source", "source_size",
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def repetition_plan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """One row per document: ``row`` (its columns, or those in ``carry``), ``size``, its source's
    ``source_size`` and ``target``, and ``copies``, how often the mix takes it.

    The result depends only on the rows, not on their order or partitioning.
    Rows with equal keys get equal copies. Null sources form one source; null or
    empty texts have no words and may still be taken. No input gives no rows.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"), F.col(key).alias("key"),
        F.col(source).alias("source"), word_count(text).alias("size"),
    )
    targets = source_targets(sized.select("source", "size"), weights, share, most).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("key")), 11) / float(1 << 53)
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", rate)
        .select("row", "size", "source_size", "target",
                (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"))
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as its plan says, with the columns of ``docs``.

    Takes the options of :func:`repetition_plan`.
    """
    planned = repetition_plan(docs, **options).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
