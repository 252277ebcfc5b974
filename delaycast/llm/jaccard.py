"""All documents whose word shingles overlap, by partitions of the shingle universe.

Sets of nearly equal size that overlap enough differ in few shingles. A hash deals
the shingles into more segments than that, so by the pigeonhole principle several
segments of two such sets are equal. Each document is indexed under its cheapest
segments only, those whose shingles are rare in the corpus: with one more of them
than there can be differences, two linked documents share at least one. Very small
sets, which may differ in one shingle at most, are indexed whole and with each
shingle left out. Documents that meet are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.components import connected_components
from delaycast.llm.settle import settle
from delaycast.llm.vectors import component_labels

SHINGLE, LEAST = 5, 75
#: Largest set indexed by deletions, how much wider each size band is, and the fewest segments of one.
TINY, BAND, SEGMENTS = 6, 4, 256
#: Segments that linked sets share at least, beyond the smallest band, and the largest bucket that is read pair by pair.
SHARED, BUCKET = 4, 8
#: Slots of the table of shingle frequencies, and the pieces in which it is added up.
SLOTS, PIECES = 1 << 22, 64
SLOT_SHIFT = np.uint64(64 - 22)
BLOCK_SETS, BLOCK_SHINGLES = 512, 2_000_000
#: Slots by which keys are told apart before texts are shuffled.
KEY_SLOTS = 1 << 22
#: Up to how many sets a shingle's pairs are listed, and the columns of a matrix of the others.
FEW, COLUMNS = 12, 2048

_ODD = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = _ODD[0]
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, size: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64; short ones are kept."""
    have = _powers.get(int(base))
    if have is None or len(have) < size:
        length = max(1 << 16, 1 << (size - 1).bit_length())
        have = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length - 1, base)]), dtype=np.uint64)
        if length <= 1 << 20:
            _powers[int(base)] = have
    return have[:size]


def shingles(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Distinct hashes of the text's runs of ``width`` words, or of all its words if they are fewer.

    Words stand between ASCII white space and compare with A-Z in lower case. A
    word's hash comes from sums over the whole text, as a polynomial of its bytes.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        runs += words[i : len(words) - width + 1 + i] * _ODD[3 + i % 32]
    return np.unique(mix(runs))


def set_number(values: np.ndarray) -> int:
    """One number for a set of hashes."""
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values))]))[0].astype(np.int64))


def differences(size: int, other: int, least: int) -> int:
    """In how many shingles sets of these sizes may differ and still link."""
    return (100 - least) * (size + other) // (100 + least)


def signatures(values: np.ndarray, cost: np.ndarray, least: int = LEAST) -> np.ndarray:
    """The numbers under which a set is indexed: any two sets that link have some in common.

    Those of the larger bands are odd, and linked sets share at least ``SHARED`` of
    them. Those of small sets are even, and one may be all that two sets share.
    """
    size, found = len(values), []
    largest = size * 100 // least
    spread = mix(values)
    if size <= TINY:
        whole = spread.sum(dtype=np.uint64)
        found.append(mix(np.append(whole - spread, whole)) & ~np.uint64(1))
    top = TINY
    while top < largest:
        bottom, top = top, top * BAND
        if top < size or largest <= bottom:
            continue
        segment = values % np.uint64(max(top, SEGMENTS))
        order = np.argsort(segment, kind="stable")
        begins = np.flatnonzero(np.diff(segment[order], prepend=np.uint64(2**63)))
        numbers = mix(np.add.reduceat(spread[order], begins) + segment[order][begins] * _ODD[40] + np.uint64(top))
        costs = np.minimum.reduceat(cost[(values >> SLOT_SHIFT).astype(np.int64)][order], begins)
        small = top == TINY * BAND
        enough = differences(size, min(largest, top), least) + (1 if small else SHARED)
        chosen = numbers[np.lexsort((numbers, costs))[:enough]]
        found.append(chosen & ~np.uint64(1) if small else chosen | np.uint64(1))
    return np.concatenate(found)


def _summaries(rows: DataFrame, width: int) -> DataFrame:
    """Each document's set size and number, and pieces of the table of shingle frequencies."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        names = ["key", "size", "set", "piece", "counts"]
        for batch in batches:
            sizes, sets = [], []
            for text in batch.column("text"):
                values = shingles(text.as_py(), width)
                np.add.at(counts, (values >> SLOT_SHIFT).astype(np.int64), 1)
                sizes.append(len(values))
                sets.append(set_number(values))
            nulls = [pa.nulls(len(sizes), t) for t in (pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), *nulls], names)
        if counts.any():
            pieces = [p.tobytes() for p in np.split(np.minimum(counts, 255).astype(np.uint8), PIECES)]
            nulls = [pa.nulls(PIECES, t) for t in (pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(PIECES, batch.column("key").type), *nulls, pa.array(range(PIECES), pa.int32()), pa.array(pieces)], names)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(summarise, f"key {kind}, size bigint, set bigint, piece int, counts binary")


def _costs(summaries: DataFrame) -> np.ndarray:
    """How frequent the shingles of each slot are, in steps of an eighth of a doubling.

    The table has a fixed size, whatever the corpus; it only orders the segments.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts")):
                total[piece] = total.get(piece, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64)
        if total:
            steps = [(8 * np.log2(c + 1)).astype(np.uint8).tobytes() for c in total.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(steps)], ["piece", "steps"])

    pieces = summaries.where("piece is not null").select("piece", "counts").repartition(PIECES, "piece")
    rows = dict(pieces.mapInArrow(add, "piece int, steps binary").collect())
    empty = bytes(SLOTS // PIECES)
    return np.frombuffer(b"".join(bytes(rows.get(i, empty)) for i in range(PIECES)), np.uint8)


def _indexed(rows: DataFrame, cost: np.ndarray, width: int, least: int) -> DataFrame:
    """Rows of ``signature`` and ``set``; a task indexes equal sets once."""
    table = cost.tobytes()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost, seen = np.frombuffer(table, np.uint8), set()
        for batch in batches:
            numbers, sets = [np.empty(0, np.uint64)], []
            for text in batch.column("text"):
                values = shingles(text.as_py(), width)
                if len(values) and (number := set_number(values)) not in seen:
                    seen.add(number)
                    numbers.append(signatures(values, cost, least))
                    sets.append((number, len(numbers[-1])))
            owner = np.repeat(np.array([s for s, _ in sets], np.int64), [n for _, n in sets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(numbers).astype(np.int64)), pa.array(owner)], ["signature", "set"])

    return rows.select("text").mapInArrow(index, "signature bigint, set bigint")


def _candidates(indexed: DataFrame) -> DataFrame:
    """Pairs of sets that connect all sets that may link.

    Common words make two sets meet by chance now and then, so the pairs of small
    buckets count only if they share enough signatures. In a large bucket, every set
    is paired with the smallest one. Two linked sets either share a large bucket or
    all that they share are small ones, so they stay connected.
    """
    by = Window.partitionBy("signature").orderBy("set")
    whole = by.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    small = F.col("n") <= BUCKET
    others = F.when(small, F.array(*[F.lead("set", k).over(by) for k in range(1, BUCKET)])).otherwise(
        F.array(F.first("set").over(by)))
    return (
        indexed.withColumn("n", F.count(F.lit(1)).over(whole)).where("n > 1")
        .select("set", (~small | (F.col("signature") % 2 == 0)).alias("sure"), others.alias("others"))
        .select("set", "sure", F.explode("others").alias("with")).where("set != with")
        .groupBy("set", "with").agg(F.count(F.lit(1)).alias("shared"), F.max("sure").alias("sure"))
        .where((F.col("shared") >= SHARED) | F.col("sure")).select("set", "with")
    )


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs.

    Shingles that few of the sets have are counted pair by pair, the others by
    products of matrices that show which sets have them.
    """
    many = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(many), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    begins = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    count = np.diff(begins, append=len(values))
    few = np.repeat(count <= FEW, count)
    total = np.zeros(many * many, np.int64)
    for shift in range(1, FEW):
        same = np.flatnonzero((values[shift:] == values[:-shift]) & few[shift:])
        total += np.bincount(owner[same] * many + owner[same + shift], minlength=many * many)
    total = total.reshape(many, many)
    total = total + total.T
    column, owner = np.repeat(np.cumsum(count > FEW) - 1, count)[~few], owner[~few]
    for begin in range(0, int((count > FEW).sum()), COLUMNS):
        low, high = np.searchsorted(column, [begin, begin + COLUMNS])
        present = np.zeros((many, COLUMNS), np.float32)
        present[owner[low:high], column[low:high] - begin] = 1
        total += (present @ present.T).astype(np.int64)
    return total


def by_slot(rows: DataFrame, key: str, keys: DataFrame, how: str, slots: int = KEY_SLOTS) -> DataFrame:
    """The ``rows`` whose ``key`` may be in the column of ``keys`` ('left_semi'), or those whose key is not ('left_anti').

    Keys are told apart by slot only. Each task gets the table of used slots, which
    has a bounded size, so that no texts are shuffled here. An exact join may follow
    and shuffles only the texts of the likely rows.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(slots))

    used = keys.select(slot(keys.columns[0]).alias("__slot")).distinct()
    return rows.join(F.broadcast(used), slot(key) == F.col("__slot"), how)


def jaccard_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE, least: int = LEAST
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Two documents link when their shingle sets overlap by at least ``least``
    percent of their union. ``component_id`` is the smallest key that links reach.
    Documents without words link with nothing; null texts have none. Keys are
    unique and not null.

    Equal sets are one throughout. Sets that meet under a signature form candidate
    groups; a group is compared pair by pair in blocks of bounded size, which pass
    on one link per set.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    summaries = settle(_summaries(rows, width))
    sizes = summaries.where("piece is null").select("key", "size", "set")
    firsts = sizes.where("size > 0").groupBy("set").agg(F.min("key").alias("first"), F.min("size").alias("size"))
    groups = connected_components(_candidates(_indexed(rows, _costs(summaries), width, least)))
    members = settle(groups.join(firsts, groups["node"] == firsts["set"]).select("first", "size", "component"))
    parts = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    kind = rows.schema["key"].dataType.simpleString()

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                values = pa.array([shingles(t.as_py(), width).tobytes() for t in part.column("text")], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], values], [*part.schema.names[:-1], "shingles"])

    blocks = (
        by_slot(rows, "key", members.select("first"), "left_semi")
        .join(members.join(parts, "component"), F.col("key") == F.col("first"))
        .select("first", "component", "parts", "text")
        .mapInArrow(shingled, f"first {kind}, component bigint, parts int, shingles binary")
        .withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
        .select("component", "low", "high", "first", "shingles")
    )

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("first")
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")]
        size = np.array([len(s) for s in sets])
        common = overlaps(sets)
        linked = 100 * common >= least * (size[:, None] + size[None, :] - common)
        near = component_labels(linked)
        moved = np.flatnonzero(near != np.arange(len(near)))
        first = block.column("first")
        return pa.table({"first": first.take(pa.array(moved)), "near": first.take(pa.array(near[moved]))})

    links = blocks.groupBy("component", "low", "high").applyInArrow(compare, f"first {kind}, near {kind}")
    linked = connected_components(links)
    of_set = firsts.join(linked, firsts["first"] == linked["node"], "left").select(
        F.col("set").alias("of"), F.coalesce("component", "first").alias("component"))
    return sizes.join(of_set, (F.col("set") == F.col("of")) & (F.col("size") > 0), "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with only the smallest key of each group that :func:`jaccard_groups` finds."""
    extra = jaccard_groups(docs, key, text, **options).where(F.col("component_id") != F.col(key))
    extra = settle(extra.select(F.col(key).alias("__extra")))
    likely = by_slot(docs, key, extra, "left_semi")
    return by_slot(docs, key, extra, "left_anti").union(
        likely.join(extra, F.col(key) == F.col("__extra"), "left_anti"))
