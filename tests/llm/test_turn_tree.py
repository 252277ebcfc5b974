"""The turn tree against a brute-force version, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from delaycast.llm import turn_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn int, role string, text string, path string"


def brute_force(paths: dict[int, tuple]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conversation, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conversation)
    rows = set()
    for node, who in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in who if len(paths[c]) == len(node))
        rows.add((
            min(who), len(node), min(members[node[:-1]]) if node else None, len(who),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def tree(spark, paths: dict[int, tuple], parts: int):
    rows = [(c, i, *turn, "x") for c, path in paths.items() for i, turn in enumerate(path)]
    random.Random(2).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = turn_tree.turn_tree(spark.createDataFrame(rows, SCHEMA), dialogues=everyone)
        assert found.columns == COLUMNS
        return [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_tree_equals_brute_force(spark, monkeypatch, parts):
    monkeypatch.setattr(turn_tree, "PIECE_BYTES", 9)
    draw = random.Random(parts)
    turns = [("a", "Hi"), ("b", "Hi"), ("a", ""), ("", "a:Hi"), ("b", "é😀" * 9)]
    paths = {c: tuple(draw.choice(turns[: draw.randint(1, 5)]) for _ in range(draw.randint(0, 6))) for c in range(90)}
    # a third of the conversations are copies of one, so their nodes lie in several shards
    paths |= {c: (turns[0], turns[4], turns[1]) for c in range(200, 260)}
    found = tree(spark, paths, parts)
    assert len(found) == len(set(found)) and set(found) == brute_force(paths)


def test_copies_of_one_conversation_and_turnless_ones(spark):
    for path in ((), (("a", "long " * 50),) * 40):
        paths = {c: path for c in range(30)}
        assert set(tree(spark, paths, 4)) == brute_force(paths)


def test_nulls_are_empty_and_no_conversations_give_no_rows(spark):
    rows = spark.createDataFrame([(1, 2, None, "b", ""), (1, None, "a", None, ""), (2, 0, "a", "", None), (2, 1, "", "b", "")], SCHEMA)
    assert {(r.depth, r.n_convs, r.saved_tokens) for r in turn_tree.turn_tree(rows).collect()} == {(0, 2, 1), (1, 2, 1), (2, 2, 1)}
    assert turn_tree.turn_tree(rows.limit(0)).count() == 0
