"""Exact duplicates by progressive refinement.

Documents are grouped by length, then by a hash of their first characters, and
only the groups that still have several members have their whole texts hashed.
Texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.jaccard import by_slot
from delaycast.llm.settle import settle

HEAD = 256
#: Slots that tell which texts to hash whole. All of them take about 10 MB in a task.
SLOTS = 1 << 18


def one_space(text: str) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _shared(rows: DataFrame, by: list[str]) -> DataFrame:
    """The rows whose values of ``by`` occur in several rows.

    The values are settled first, so that the join deals both sides anew and Spark
    can split the rows of a value that a large part of them have.
    """
    several = settle(rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return rows.join(several, by, "left_semi")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that have copies, as ``key``, with ``keep`` (smallest key of the group) and ``copies``.

    Texts are equal when they are identical with white space runs as one space;
    null and empty texts are equal. Keys are unique. No input gives no rows.

    A few texts more than needed are hashed, in a very large corpus most of them, as
    the slots of their keys are in use. Their hashes are unique and form no group.
    """
    content = one_space(text)
    brief = settle(docs.select(
        F.col(key).alias("key"), F.length(content).alias("length"),
        F.xxhash64(F.substring(content, 1, HEAD)).alias("head"),
    ))
    left = _shared(_shared(brief, ["length"]), ["length", "head"]).select("key")
    full = settle(
        by_slot(docs.select(F.col(key).alias("key"), F.col(text).alias("content")), "key", left, "left_semi", SLOTS)
        .where("key is not null").select("key", F.unhex(F.sha2(one_space("content"), 256)).alias("digest"))
    )
    groups = full.groupBy("digest").agg(F.min("key").alias("keep"), F.count(F.lit(1)).alias("copies"))
    return full.join(settle(groups.where("copies > 1")), "digest").select("key", "keep", "copies")


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat another one with a smaller key."""
    extra = duplicate_groups(docs, key, text).where("key != keep").select(F.col("key").alias("__extra"))
    return docs.join(extra, F.col(key) == F.col("__extra"), "left_anti")
