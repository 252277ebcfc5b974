"""Near-duplicate vectors by Euclidean hashing with exact cosine checks.

Vectors of length one lie close together when their cosine is high. Each of
several tables projects them onto random directions and cuts the projections into
slots of equal width; vectors with the same slots share a bucket. Within a bucket
all pairs are compared exactly, in blocks, and only counts and one link per vector
leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.components import connected_components
from delaycast.llm.settle import settle

#: Tables, projections of each, and slot width: two vectors with a cosine of 0.98 meet with a chance of 0.98.
TABLES, PROJECTIONS, WIDTH, SEED = 24, 16, 1.5, 5
BLOCK = 1024


def slots(unit: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One bucket number per row of ``unit`` and table."""
    random = np.random.default_rng([seed, unit.shape[1]])
    directions = random.standard_normal((unit.shape[1], tables * projections))
    cells = np.floor(unit @ directions / width + random.random(tables * projections)).astype(np.int64)
    mixers = random.integers(1, 2**62, tables * projections) * 2 + 1
    return (cells * mixers).reshape(len(unit), tables, projections).sum(axis=2)


def unit_rows(vectors: list) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which vectors can be compared, and those scaled to length one, in double precision."""
    usable, units = np.zeros(len(vectors), bool), []
    for i, vector in enumerate(vectors):
        if vector is None or not len(vector):
            continue
        values = np.asarray(vector, dtype=np.float64)
        top = np.abs(values).max()
        if np.isfinite(top) and top > 0:
            usable[i] = True
            units.append(values / top / np.linalg.norm(values / top))
    return usable, units


def component_labels(linked: np.ndarray) -> np.ndarray:
    """Of each row of a symmetric matrix of links, the smallest row that it reaches."""
    labels = np.arange(len(linked))
    while True:
        low = np.minimum(labels, np.where(linked, labels[None, :], len(linked)).min(axis=1, initial=len(linked)))
        low = low[low]
        if (low == labels).all():
            return labels
        labels = low


def _distinct_vectors(vectors: DataFrame, tables: int, projections: int, width: float, seed: int) -> DataFrame:
    """Usable vectors with their buckets, by ``id``, ``label`` and content."""
    kind = vectors.schema["id"].dataType.simpleString(), vectors.schema["label"].dataType.simpleString()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            usable, units = unit_rows(batch["vector"].tolist())
            batch = batch[usable]
            sizes = np.array([len(u) for u in units], int)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = np.stack([units[i] for i in rows])
                yield pd.DataFrame({
                    "id": batch["id"].iloc[rows].to_numpy(), "label": batch["label"].iloc[rows].to_numpy(),
                    "unit": [u.tobytes() for u in unit], "buckets": list(slots(unit, tables, projections, width, seed)),
                })

    return vectors.where("label is not null").mapInPandas(
        hashed, f"id {kind[0]}, label {kind[1]}, unit binary, buckets array<bigint>")


def _shared_buckets(distinct: DataFrame, placed: DataFrame) -> DataFrame:
    """The buckets in which several vectors meet, with ``n``, their number.

    Close vectors meet in many tables. Of buckets with the same members only the one in
    the first table is returned, as all links of the others count there. If ``first`` is
    not unique, members can't be told by it, and all shared buckets are returned.
    """
    unique = distinct.groupBy("first").count().where("count > 1").isEmpty()
    return (
        placed.groupBy("label", "size", "table", "bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("first")).alias("members")).where("n > 1")
        .groupBy("label", "size", "n", "members", *([] if unique else ["table", "bucket"]))
        .agg(F.min(F.struct("table", "bucket")).alias("place")).select("label", "size", "place.*", "n")
    )


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98,
    tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH, seed: int = SEED,
) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and not null, a table puts them
    into one bucket, and their cosine is at least ``least``. ``component_id`` is the
    smallest key that links reach, and a row is ``kept`` if that is its own. Null,
    empty and zero vectors, and those with null or infinite components, link with
    nothing; neither do vectors of different lengths. Keys are unique.

    Equal vectors are compared once and count as often as they occur. A large
    bucket is cut into blocks, and each pair of blocks is a task of its own.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    hashed = settle(_distinct_vectors(rows, tables, projections, width, seed))
    content = F.sha2("unit", 256).alias("content")
    equal = hashed.select("id", "label", content)
    distinct = settle(
        hashed.select("id", "label", content, "unit", "buckets").groupBy("label", "content")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"),
             F.any_value("unit").alias("unit"), F.any_value("buckets").alias("buckets"))
    )
    where = ["label", "size", "table", "bucket"]
    placed = distinct.select("first", "label", F.length("unit").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    shared = _shared_buckets(distinct, placed).withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    blocks = (
        placed.join(shared, where)
        .join(distinct.select("first", "copies", "unit", "buckets"), "first")
        .withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
        .select(*where, "low", "high", "part", "first", "copies", "unit", "buckets")
    )
    id_type = rows.schema["id"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("first")
        units = np.stack([np.frombuffer(u.as_buffer()) for u in block.column("unit")])
        buckets = pc.list_flatten(block.column("buckets")).to_numpy().reshape(len(units), -1)
        linked = units @ units.T >= least
        np.fill_diagonal(linked, False)
        if block.column("low")[0] != block.column("high")[0]:
            part = block.column("part").to_numpy()
            linked &= part[:, None] != part[None, :]
        labels = component_labels(linked)
        for earlier in range(block.column("table")[0].as_py()):
            linked &= buckets[:, None, earlier] != buckets[None, :, earlier]
        first = block.column("first")
        links = linked @ block.column("copies").to_numpy()
        return pa.table({"first": first, "links": links, "near": first.take(pa.array(labels))})

    found = settle(
        blocks.groupBy(*where, "low", "high").applyInArrow(compare, f"first {id_type}, links bigint, near {id_type}")
        .where("links > 0 or near != first")
    )
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("first", "near"))
    of_content = (
        distinct.select("first", "label", "content", "copies").join(counts, "first", "left")
        .join(groups.select(F.col("node").alias("first"), "component"), "first", "left")
        .select("label", "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "first").alias("component"))
    )
    linked = equal.join(of_content, ["label", "content"]).select(F.col("id").alias("of"), "links", "component")
    return rows.select("id").join(linked, F.col("id") == F.col("of"), "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
