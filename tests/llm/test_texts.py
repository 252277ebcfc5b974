"""Text operators against brute-force versions on small tables, made up for the tests."""

from __future__ import annotations

import os
import re
import time
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
import zstandard
from pyspark.sql import functions as F

from delaycast.llm import exact, jaccard, licenses, mixing, packing, passages, perspectives, quality

BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    BASE, BASE.replace("word30", "other"), BASE + " tail", BASE, None, "", " \n", "one two", "One  two", "one two three",
    "a b c d e f g", "a b c d e f g h", " ".join(f"long{i % 977}" for i in range(30000)), "MIT License, mit license.",
    "under the GNU Lesser General Public License 2.1",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, 7, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, `key` string")


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_groups_equal_brute_force(docs):
    sets = [shingle_set(t) for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_near_duplicates_are_dropped_without_shuffling_all_texts(spark, docs):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        kept = jaccard.drop_near_duplicates(docs)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"BroadcastHashJoin .*LeftAnti", plan) and re.search(r"BroadcastHashJoin .*LeftSemi", plan)
        assert sorted(r.doc_id for r in kept.collect()) == sorted(
            r.doc_id for r in jaccard.jaccard_groups(docs).where("doc_id = component_id").collect())
    finally:
        spark.conf.set(setting, before)


def test_rows_by_slot_hold_all_keys_and_few_others(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "key")
    keys = rows.where("key % 100 = 7").withColumnRenamed("key", "first")
    likely = {r.key for r in jaccard.by_slot(rows, "key", keys, "left_semi").collect()}
    others = {r.key for r in jaccard.by_slot(rows, "key", keys, "left_anti").collect()}
    assert set(range(7, 20_000, 100)) <= likely and len(likely) < 220
    assert others == set(range(20_000)) - likely


def test_overlaps_count_rare_and_frequent_members():
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 90, 40)).astype(np.uint64) for _ in range(30)]
    want = [[len(set(a) & set(b)) for b in sets] for a in sets]
    got = jaccard.overlaps(sets)
    assert all(got[i][j] == want[i][j] for i in range(30) for j in range(30) if i != j)


def test_exact_groups_ignore_white_space(docs):
    same = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    count = Counter(same)
    got = {r.key: (r.keep, r.copies) for r in exact.duplicate_groups(docs).collect()}
    assert got == {i: (same.index(t), count[t]) for i, t in enumerate(same) if count[t] > 1}
    assert exact.drop_duplicates(docs).count() == len(count)


def test_exact_groups_are_found_without_shuffling_texts(spark, monkeypatch):
    # ids that are missing or come again are made up for the test
    rows = [(i, f"text {i % 40}") for i in range(60)] + [(None, "text 30"), (None, "text 3"), (None, "alone"), (7, "text 7"), (8, "other")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = [text for key, text in rows if key is not None]
    want = sorted((key, min(k for k, t in rows if t == text and k is not None), texts.count(text))
                  for key, text in rows if key is not None and texts.count(text) > 1)
    settle, plans = exact.settle, []
    monkeypatch.setattr(exact, "settle", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or settle(df))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        for slots in (exact.SLOTS, 1):  # with one slot all texts are hashed
            monkeypatch.setattr(exact, "SLOTS", slots)
            assert sorted(map(tuple, exact.duplicate_groups(table).collect())) == want
    finally:
        spark.conf.set(setting, before)
    assert any("sha2" in plan for plan in plans) and not any("hashpartitioning(key#" in plan for plan in plans)


def test_mixture_meets_targets_and_repeats_itself(docs, spark):
    plan = mixing.repetition_plan(docs).select("row.doc_id", "size", "source_size", "target", "copies").collect()
    assert len(plan) == len(TEXTS)
    assert all(0 <= r.copies <= 2 and r.target <= 2 * r.source_size + 1e-9 for r in plan)
    again = mixing.repetition_plan(docs.repartition(5)).select("row.doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in plan} == {r.doc_id: r.copies for r in again}
    assert mixing.mix_sources(docs).columns == docs.columns
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1000), (None, 50)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 200 and targets["b"] == 20 and targets[None] == 100
    assert sum(targets.values()) == pytest.approx(1.5 * 1160)


def test_license_places_equal_brute_force(docs):
    for r in licenses.scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[r.doc_id] or "").lower())
        places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                        if words[i : i + len(phrase.split())] == phrase.split())
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        if r.doc_id == 14:
            assert r.labels == "lgpl" and r.score > 0.8
    assert len(licenses.rules()) > 200


def test_licenses_are_found_without_their_full_names(spark):
    # notices made up for the test, after the usual wordings
    notices = [
        ("// SPDX-License-Identifier: MIT", "mit"), ("# SPDX-License-Identifier: Apache-2.0", "apache"),
        ("SPDX-License-Identifier: BSD-3-Clause", "bsd"), ("SPDX-License-Identifier: MPL-2.0", "mpl"),
        ("SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR MIT", "gpl,mit"),
        ("SPDX-License-Identifier: ISC\nLoads files and curl output", "isc"),
        ("SPDX-License-Identifier: MIT OR Apache-2.0 OR Zlib", "apache,mit,zlib"),
        ("Under LGPL v2.1.", "lgpl"), ("It is AGPL software", "agpl"), ("GPLv3 only", "gpl"), ("Code: Apache 2.0", "apache"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software", "mit"),
        ("Redistribution and use in source and binary forms, with or without\n# modification, are permitted", "bsd"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
         " granted, provided that", "isc"),
        ("Released under MIT.", "mit"), ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"),
        ("See https://www.apache.org/licenses/LICENSE-2.0", "apache"), ("released under the MIT license", "mit"),
        ("Wir fahren mit Apache 2.0.55 und mit der License mit", ""), ("They won 2-0 in the EPL", ""),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id int, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(rows).collect()}
    assert [(text, found[i]) for i, (text, _) in enumerate(notices)] == notices


def test_license_labels_equal_plain_rules(spark):
    # texts made up for the test from names, wordings and other words
    draw = np.random.default_rng(12)
    names = [re.sub(r"\(\?:([^|()]*)[^()]*\)\??|\[(.)[^]]*\]|\?", r"\1\2", n.split("|")[0]) for _, _, n in licenses.LICENSES]
    parts = names + ["licensed under the", "released under", "version 2", "2 0", "or later", "SPDX-License-Identifier: MIT", "Der", "See the", ".", "all rights reserved"]
    texts = [" ".join(draw.choice(parts, draw.integers(1, 12))) for _ in range(150)] + ["", None]
    # names whose patterns have optional parts, written out
    texts += ["CeCILL B license", "the libpng license", "GNU all-permissive license", "PolyForm Strict License"]
    rules = [(r, regex.compile(r["pattern"])) for r in licenses.rules()]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for i, text in enumerate(texts):
        words = " ".join(regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
        spans = [(m.start(), m.end(), r["place"], r["label"]) for r, pattern in rules if r["keyword"] in words for m in pattern.finditer(words)]
        outer = [a for a in spans if not any(
            b[0] <= a[0] and b[1] >= a[1] and (b[1] - b[0] > a[1] - a[0] or b[2] < a[2]) for b in spans)]
        assert sorted((d.begin, d.end, d.label) for d in found[i].detections) == sorted((b, e, label) for b, e, _, label in outer), text
        assert set(found[i].labels.split(",")) - {""} == {a[3] for a in outer} | (set(found[i].base_labels.split(",")) - {""})
    everywhere = {d.label for r in found.values() for d in r.detections}
    assert {label for label, _, _ in licenses.LICENSES} - everywhere == set()


def test_many_license_mentions_in_one_text_take_seconds(spark):
    text = "Released under the MIT License, version 2. See the Apache License. " * 10_000
    began = time.monotonic()
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row.n_base, len(row.detections), row.labels) == (20_000, 20_000, "apache,mit")
    assert time.monotonic() - began < 30


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing._tokenizer(path)
    rows = packing.pack_documents(docs, path).collect()
    taken, total = {}, 0
    for r in rows:
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in taken.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 4096
        total += at
    assert len(taken) == -(-total // 4096)
    for r in rows:
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1]
        part = ids[r.start : r.start + r.length]
        assert len(part) == r.length and r.start == 4096 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())


def test_packing_groups_stay_small_when_lengths_fill_no_sequence(spark, monkeypatch):
    pack, group_sizes = packing._pack_groups, []

    def watched(items, groups, *rest):
        group_sizes.append(items.count() / groups)
        return pack(items, groups, *rest)

    monkeypatch.setattr(packing, "GROUP_ITEMS", 50)
    monkeypatch.setattr(packing, "_pack_groups", watched)
    pieces = spark.range(600).select("id", F.when(F.col("id") % 3 > 0, 2500).otherwise(300).alias("length"))
    taken = {}
    for r in packing.pack_pieces(pieces).collect():
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length, r.id))
    assert max(group_sizes) <= 50
    assert sorted(i for spans in taken.values() for _, _, i in spans) == list(range(600))
    for spans in taken.values():
        ends = [0] + [offset + length for offset, length, _ in sorted(spans)]
        assert [offset for offset, _, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 4096
    assert 400 <= len(taken) <= 404


def test_word_ids_are_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a., b. don't 'S x_, y", "ΑΣ, ΑΣ. İ K.", "a\x1cb", "<|ENDOFTEXT|> <|endoftext|>, z", "½, x.́ y", "한국, 각."]
    tokenizer = packing._tokenizer(path)
    assert packing.encode(texts, path) == [
        packing._packed(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_word_ids_next_to_marks_are_right_for_every_letter():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = [c for c in map(chr, range(0x110000)) if c.isalnum() or unicodedata.category(c)[0] == "M"]
    texts = [f"{c}, {c}. a{c}, .{c} ,{c}{c}." for c in letters]
    whole = packing._tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)
    found = packing.encode(texts, path)
    assert [c for c, ids, e in zip(letters, found, whole) if ids != packing._packed(e.ids)] == []


def test_repeated_passages_go_from_later_documents(spark):
    passage = "The first sentence is here. A second one follows it at once. The third one ends the passage. "
    rows = [(1, "Own start. " + passage), (2, "Another start of its own. " + passage + "And an end."), (3, "Clean text. No repeats."), (4, None)]
    got = {r.doc_id: (r.text, r.removed) for r in passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Another start of its own. And an end.", 3), 3: (rows[2][1], 0), 4: ("", 0)}


def test_sentences_join_to_the_text():
    for text in [*filter(None, TEXTS), " Lead.  Two!\n\nThree?\x0b ", "a.b. c.\nd", "\n\n", "no end"]:
        assert "".join(passages.sentences(text)) == text
    assert passages.sentences("One. Two!\n Three.four\nfive") == ["One. ", "Two!\n ", "Three.four\n", "five"]


def test_repeated_runs_equal_brute_force(spark):
    random = np.random.default_rng(8)
    lines = [f"Line {i} {'long ' * (i % 9)}ends. " for i in range(12)] + ["Yes. ", "No.\n"]
    texts = ["".join(random.choice(lines, random.integers(0, 30))) for _ in range(40)]
    seen, want = set(), set()
    for i, text in enumerate(texts):
        parts = [s.strip() for s in re.findall(r"[^.]+\.\s*", text)]
        for a in range(len(parts)):
            b = next((b for b in range(a + 2, len(parts) + 1) if sum(map(len, parts[a:b])) >= 80), None)
            if b:
                want |= {(i, a, b)} if tuple(parts[a:b]) in seen else set()
                seen.add(tuple(parts[a:b]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert want and {tuple(r) for r in passages.repeated_runs(docs).collect()} == want


def test_every_participant_is_once_the_assistant(spark):
    turns = [(1, 0, "system", "Rules."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, None, None), (2, 0, "system", "x")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert Counter(r.perspective for r in rows) == {"ann": 4, "bob": 4, "unnamed": 4}
    for r in rows:
        assert r.trained == (r.role == "assistant") == (r.turn == {"ann": 1, "bob": 2, "unnamed": 3}[r.perspective])
        assert r.name == (turns[r.turn][2] or "unnamed" if r.role == "user" else None)


def test_quality_separates_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(documents, labels.where(~held))
    scored = quality.score_quality(documents, model).join(labels.where(held), "doc_id").toPandas()
    good, bad = scored[scored.quality == 1].score, scored[scored.quality == 0].score
    assert np.mean(good.to_numpy()[:, None] > bad.to_numpy()[None, :]) > 0.95
    assert (good >= 0.3).mean() > 0.97
    unlabelled = quality.fit_quality(documents.limit(0), labels.limit(0))
    assert unlabelled.probability(0.1) == pytest.approx(0.5)


def test_quality_learns_from_what_stands_late_in_texts(spark):
    # made-up words: all texts begin alike, and only their later lines differ by label
    rng = np.random.default_rng(5)
    begin, good, bad = ([f"{kind}{i * 7919 % 1000}" for i in range(200)] for kind in ("start", "fine", "junk"))
    lines = lambda words, n: "\n".join(" ".join(rng.choice(words, 8)) for _ in range(n))
    rows = [(i, lines(begin, 40) + "\n" + lines(good if i % 2 else bad, 80), i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    new = spark.createDataFrame([(0, lines(bad, 50)), (1, lines(good, 50))], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in quality.score_quality(new, model).collect()}
    assert scores[0] < 0.2 and scores[1] > 0.8


def test_quality_dictionaries_hold_lines_from_all_over(spark, monkeypatch):
    # made-up lines, ten times as many as fit, and some that both kinds of text have
    monkeypatch.setattr(quality, "DICTIONARY_BYTES", 6000)
    rows = [(i % 2, "\n".join(["shared by all", *(f"text {i} has line {n:05d}" for n in range(100))])) for i in range(60)]
    for label, content in zip((1, 0), quality._dictionaries(spark.createDataFrame(rows, "label int, text string"))):
        lines = content.decode().split("\n")
        found = [tuple(map(int, re.findall(r"\d+", line))) for line in lines]
        assert 0.7 * 6000 < len(content) < 1.3 * 6000 and all(len(pair) == 2 and pair[0] % 2 == label for pair in found)
        assert len({i for i, _ in found}) == 30 and 35 < np.mean([n for _, n in found]) < 65


def test_quality_equals_plain_compression(spark):
    model = quality.QualityModel(b"fine words here " * 20, b"junk spam buy " * 20, 0.3, 9.0)
    texts = [None, "", "fine words here", "junk spam buy now", "fine words " * 9000]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[2]])], "doc_id int, text string, score int")

    def size(part: bytes, words: bytes) -> int:
        data = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return len(zstandard.ZstdCompressor(level=6, write_checksum=False, write_content_size=False, dict_data=data).compress(part))

    found = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        saved = sum(size(p, model.bad) - size(p, model.good) for p in (data[a : a + 2048] for a in range(0, len(data), 2048)))
        assert found[i] == pytest.approx(1 / (1 + np.exp(-(0.3 + 9 * saved / max(1, len(data))))), abs=0.02)
    assert found[5] == found[2] and quality.score_quality(table.limit(0), model).count() == 0


def test_quality_changes_dictionaries_rarely(monkeypatch):
    monkeypatch.setattr(quality, "CHUNKS", 20)
    compressors, turns = quality.Compressors(b"fine words here " * 20, b"junk spam buy " * 20), []

    class Watched:
        def __init__(self, name: str):
            self.name, self.compressor = name, getattr(compressors, name)

        def compress(self, part: bytes) -> bytes:
            turns.extend([self.name] * (turns[-1:] != [self.name]))
            return self.compressor.compress(part)

    texts = ["", "fine words here", "junk spam buy now", "", "fine junk \ud800 " * 5000, *(f"words {i}" for i in range(50)), ""]
    want = []
    for data in (text.encode("utf-8", "replace") for text in texts):
        parts = [data[at : at + 2048] for at in range(0, len(data), 2048)]
        want.append(sum(len(compressors.bad.compress(p)) - len(compressors.good.compress(p)) for p in parts) / max(1, len(data)))
    compressors.good, compressors.bad = Watched("good"), Watched("bad")
    assert compressors.differences(texts).tolist() == want
    assert len(turns) == 2 * 5
    assert compressors.differences([]).tolist() == []


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (jaccard.jaccard_groups(none), exact.duplicate_groups(none), mixing.mix_sources(none),
                   licenses.scan_licenses(none), packing.pack_documents(none, path), passages.remove_repeated_passages(none)):
        assert result.count() == 0
