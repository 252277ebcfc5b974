"""The tree of all turn sequences that conversations start with.

Each conversation becomes a path of fixed-width turn codes, and the paths are sorted
across the cluster, so every node's conversations stand side by side. Most nodes lie
within one part of the order (a shard) and are finished there. The others make up the
skeleton: prefixes that the last path before a border between shards and the first one
after it have in common. Shards pass on partial sums for these, which are then added up.

Every number is a sum over conversations in their order. A node is new at the first
path that has it and ends at the last, so a skeleton node counts as a child in the
shard where it is new, and as a leaf in the one where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.settle import settle

#: Bytes of a turn's code: a digest of its speaker and text, then the text's length in code points.
DIGEST, LENGTH = 12, 4
CODE = DIGEST + LENGTH
#: Skeleton nodes up to which the skeleton is sent to all tasks; a larger one is joined by shuffling.
BROADCAST_NODES = 500_000
#: Output rows of a batch, and bytes of one piece of a skeleton node's list of conversations.
BATCH_ROWS, PIECE_BYTES = 10_000, 1 << 20


def turn_code(speaker: Column, text: Column) -> Column:
    """A turn as hexadecimal digits of fixed number."""
    content = F.concat(F.length(speaker).cast("string"), F.lit(":"), speaker, text)
    return F.concat(F.substring(F.md5(content.cast("binary")), 1, 2 * DIGEST), F.lpad(F.hex(F.length(text)), 2 * LENGTH, "0"))


def common_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common from their start."""
    low, high = 0, min(len(one), len(other)) // CODE
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * CODE : middle * CODE] == other[low * CODE : middle * CODE]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    """An open node of the path at hand: what is known of its part in this shard."""

    __slots__ = ("new", "first", "members", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, new: bool):
        self.new, self.first, self.members, self.children, self.leaves, self.saved = new, None, 0, 0, 0, 0
        self.ends: list[str] = []
        self.waiting: list[list] = []  # finished children, which need this node's first conversation


class _Shard:
    """Builds the nodes of one shard from its paths in their order.

    ``before`` and ``after`` are how many turns its first and last path share with
    the shards next to it, -1 where there is none; ``owners[d]`` is the shard where
    the node of depth ``d`` on the first path is new.
    """

    def __init__(self, number: int, before: int, after: int, owners: list[int], piece_bytes: int = PIECE_BYTES):
        self.number, self.before, self.after, self.owners, self.piece_bytes = number, before, after, owners, piece_bytes
        self.stack = [_Node(False) for _ in range(before + 1)]
        self.path: bytes | None = None
        self.rows: list[list] = []

    def _owner(self, depth: int, shared_before: bool) -> int:
        return self.owners[depth] if shared_before else self.number

    def _close(self, ended: bool) -> None:
        """Finish the deepest open node; ``ended`` unless the next shard has more of it."""
        depth, node = len(self.stack) - 1, self.stack.pop()
        if ended and len(self.path) == depth * CODE:
            node.leaves += 1
        if depth:
            size = int.from_bytes(self.path[depth * CODE - LENGTH : depth * CODE], "big")
            node.saved += (node.members - node.new) * size
            above = self.stack[-1]
            above.first = node.first if above.first is None or node.first < above.first else above.first
            above.members += node.members
            above.leaves += node.leaves
            above.saved += node.saved
            above.children += node.new
        values = [node.first, depth, node.members, node.children, node.leaves, node.saved]
        if ended and node.new:
            ends = sha256(",".join(node.ends).encode()).hexdigest()
            for row in node.waiting:
                row[6] = node.first
            self.rows += node.waiting
            row = [*values, None, None, None, ends, None, None]
            if not depth:
                self.rows.append(row)
            elif not above.new:
                row[7:9] = self._owner(depth - 1, True), depth - 1
                self.rows.append(row)
            else:
                above.waiting.append(row)
            return
        owner = self._owner(depth, not node.new)
        for row in node.waiting:
            row[7:9] = owner, depth
        self.rows += node.waiting
        above_owner = [self._owner(depth - 1, not above.new), depth - 1] if depth else [None, None]
        pieces, size = [[]], 0
        for end in node.ends:
            if size > self.piece_bytes:
                pieces.append([])
                size = 0
            pieces[-1].append(end)
            size += len(end) + 1
        for number, piece in enumerate(pieces):
            counts = values if not number else [None, depth, 0, 0, 0, 0]
            self.rows.append([*counts, None, *above_owner, ",".join(piece) if piece else None, owner, (self.number << 32) + number])

    def add(self, path: bytes, conversation) -> None:
        """The next conversation in the order."""
        shared = self.before if self.path is None else common_turns(self.path, path)
        while len(self.stack) > shared + 1:
            self._close(True)
        self.path = path
        while len(self.stack) <= len(path) // CODE:
            self.stack.append(_Node(True))
        node = self.stack[-1]
        node.first = conversation if node.first is None or conversation < node.first else node.first
        node.members += 1
        node.ends.append(str(conversation))

    def finish(self) -> None:
        while self.stack:
            self._close(len(self.stack) - 1 > self.after)


def conversation_paths(
    turns: DataFrame, dialogue: str, turn: str, speaker: str, text: str, dialogues: DataFrame | None = None
) -> DataFrame:
    """``conversation`` and ``path``: the codes of its turns in their order."""
    rows = turns.select(
        F.col(dialogue).alias("conversation"), F.col(turn).alias("turn"),
        turn_code(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (speaker, text))).alias("code"))
    paths = rows.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("turn", "code"))).alias("turns"))
    paths = paths.select("conversation", F.unhex(F.array_join(F.transform("turns", lambda t: t["code"]), "")).alias("path"))
    if dialogues is None:
        return paths
    every = dialogues.select(F.col(dialogue).alias("of")).distinct()
    return every.join(paths, F.col("of") == F.col("conversation"), "left").select(
        F.col("of").alias("conversation"), F.coalesce("path", F.lit(b"")).alias("path"))


def _borders(paths: DataFrame) -> list[tuple[int, int, int]]:
    """Each shard's number, and how many turns its first path shares with the last one before it and with its own last."""

    @F.pandas_udf("int")
    def shared(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([-1 if a is None else common_turns(a, b) for a, b in zip(one, other)])

    ends = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.orderBy("shard")))
    return sorted(map(tuple, ends.select("shard", shared("before", "first"), shared("first", "last")).collect()))


def _skeleton(borders: list[tuple[int, int, int]]) -> dict[int, tuple[int, int, list[int]]]:
    """What each shard must know of its neighbours: see :class:`_Shard`."""
    known, owners = {}, []
    for i, (shard, before, within) in enumerate(borders):
        owners = owners[: before + 1]
        after = borders[i + 1][1] if i + 1 < len(borders) else -1
        known[shard] = before, after, owners
        kept = owners[: within + 1]
        owners = kept + [shard] * (after + 1 - len(kept))
    return known


def turn_tree(
    turns: DataFrame, dialogue: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
    dialogues: DataFrame | None = None,
) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation starts with, the empty one included.

    Conversations are ordered by ``turn``, null first, and turns with equal numbers
    by a digest of their content; null speakers and texts are empty. ``dialogues`` may name
    conversations without any turn. Other columns are ignored. No conversations give
    no rows.

    Returns the smallest ``conv_id`` that starts with the sequence, its ``depth``,
    ``parent_conv_id`` (the ``conv_id`` of the sequence without its last turn),
    ``n_convs``, ``n_children``, ``n_leaves`` (sequences below it, or itself, that
    nothing continues), ``saved_tokens`` (code points that a store of the tree saves
    at and below it) and ``ends_sha256``, a digest of the conversations that end there.

    A conversation's codes, 16 bytes a turn, must fit into a row. Conversations that
    are all equal may lie in any number of shards; only their numbers, as text, pass
    through one task to be digested.
    """
    kind = turns.schema[dialogue].dataType.simpleString()
    paths = settle(
        conversation_paths(turns, dialogue, turn, speaker, text, dialogues)
        .repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")
    ).select(F.spark_partition_id().alias("shard"), "path", "conversation")
    borders = _borders(paths)
    skeleton = _skeleton(borders)
    names = ["first", "depth", "members", "children", "leaves", "saved", "parent", "of_shard", "of_depth", "ends", "owner", "piece"]
    schema = (f"first {kind}, depth int, members bigint, children bigint, leaves bigint, saved bigint, parent {kind}, "
              "of_shard int, of_depth int, ends string, owner int, piece bigint")

    piece_bytes = PIECE_BYTES

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            id_type = batch.column("conversation").type
            types = dict(zip(names, [
                id_type, pa.int32(), *[pa.int64()] * 4, id_type, pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int64()]))
            if shard is None and batch.num_rows:
                number = batch.column("shard")[0].as_py()
                shard = _Shard(number, *skeleton[number], piece_bytes)
            for path, conversation in zip(batch.column("path").to_pylist(), batch.column("conversation").to_pylist()):
                shard.add(path, conversation)
                if len(shard.rows) >= BATCH_ROWS:
                    yield _batch(shard.rows, types)
                    shard.rows = []
        if shard:
            shard.finish()
            for at in range(0, len(shard.rows), BATCH_ROWS):
                yield _batch(shard.rows[at : at + BATCH_ROWS], types)

    nodes = settle(paths.mapInArrow(build, schema))
    partial = nodes.where("owner is not null")
    summed = partial.groupBy("owner", "depth").agg(
        F.min("first").alias("first"), *[F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")],
        F.any_value("of_shard").alias("of_shard"), F.any_value("of_depth").alias("of_depth"))
    shared = summed.join(_digests(partial), ["owner", "depth"])
    columns = ["first", "depth", "members", "children", "leaves", "saved", "of_shard", "of_depth", "ends"]
    whole = nodes.where("owner is null").select("parent", *columns).unionByName(
        shared.select(F.lit(None).cast(kind).alias("parent"), *columns))
    above = summed.select(F.col("owner").alias("at_shard"), F.col("depth").alias("at_depth"), F.col("first").alias("above"))
    if sum(before + 1 for _, before, _ in borders) <= BROADCAST_NODES:
        above = F.broadcast(above)
    at = (F.col("of_shard") == F.col("at_shard")) & (F.col("of_depth") == F.col("at_depth"))
    return whole.join(above, at, "left").select(
        F.col("first").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"),
        F.coalesce("parent", "above").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"))


def _batch(rows: list[list], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def _digests(partial: DataFrame) -> DataFrame:
    """Of each skeleton node, the digest of its whole list of ends, from pieces in their order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, filled = None, None, False
        done: list[tuple] = []
        for batch in batches:
            for owner, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("owner", "depth", "ends"))):
                if (owner, depth) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state, filled = (owner, depth), sha256(), False
                if ends is not None:
                    state.update(("," * filled + ends).encode())
                    filled = True
        if node:
            done.append((*node, state.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done), (pa.int32(), pa.int32(), pa.string()))], ["owner", "depth", "ends"])

    return (
        partial.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "piece")
        .select("owner", "depth", "ends").mapInArrow(digest, "owner int, depth int, ends string")
    )
