"""Aligned tokens against a plain version that tokenises whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from delaycast.llm import alignment

# texts made up for the test, with characters that the tokenizers split or change
TEXTS = [
    "The quick brown fox.", "The the THE quick", None, "", " ", "\n", " lead and trail  ", "naïve café Straße\nnächste Zeile",
    "漢字かな混じり文 text 한국어 ไทย", "😀 emoji 👩‍👩‍👧 done", "a\x00b\tc\r\n  d e f", "<|endoftext|> and <s> </s> <0x41>",
    "literal ▁ mark", "x" * 3000, "word " * 400, "1234567 3.14159 ...!!! ---", "don't can't 'll", "The quick brown fox.",
    "an oﬃce word changes", "ＷＩＤＥ letters change", "plain words beside them",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(aligner: alignment.Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    ids, others = aligner.one.encode(" " + text, add_special_tokens=False).ids, aligner.other.encode(text)
    sides = [[(i, aligner.one_bytes[i]) for i in ids], [(i, aligner.other_bytes[i]) for i in others]]
    if any(b"".join(data for _, data in side) != (" " + text).encode() for side in sides):
        return []
    groups, left, right = [], [], []
    sizes, taken = [0, 0], [0, 0]
    while taken != [len(ids), len(others)]:
        behind = 0 if sizes[0] <= sizes[1] else 1
        token, data = sides[behind][taken[behind]]
        (left, right)[behind].append(token)
        taken[behind] += 1
        sizes[behind] += len(data)
        if sizes[0] == sizes[1]:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_whole_texts(spark, files, monkeypatch):
    draw = random.Random(4)
    letters = list("abc é漢😀. ,\n\t'1") + ["the ", " and", "tion"]
    texts = TEXTS + ["".join(draw.choice(letters) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    aligner = alignment.Aligner(*files)
    groups = [plain_groups(aligner, t) for t in texts]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    holders = Counter(pair for found in links for pair in found)
    highest: dict[int, int] = {}
    for (a, _), n in holders.items():
        highest[a] = max(n, highest.get(a, 0))
    # blocks of few pairs, so that links of several blocks are added up
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 200)
    monkeypatch.setattr(alignment, "SLICE", 7)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(rows, *files).collect()}
    assert len(found) == len(texts) and sum(map(bool, groups)) > 150
    for i, (g, pairs) in enumerate(zip(groups, links)):
        digest = sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g).encode()).hexdigest()
        assert found[i] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(pairs.values()),
            sum(n for pair, n in pairs.items() if holders[pair] == highest[pair[0]]),
            sum(n * holders[pair] for pair, n in pairs.items()), digest if g else ""), texts[i]


def test_kept_chunks_are_forgotten_without_change(files, monkeypatch):
    aligner = alignment.Aligner(*files)
    want = [(a, b, c.tolist(), d.tolist()) for a, b, c, d in aligner.align(TEXTS)]
    monkeypatch.setattr(alignment, "KEPT_CHUNKS", 3)
    assert [(a, b, c.tolist(), d.tolist()) for t in TEXTS for a, b, c, d in aligner.align([t])] == want


def test_no_documents_give_no_rows(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string, block int")
    assert alignment.align_tokens(none, *files).count() == 0
