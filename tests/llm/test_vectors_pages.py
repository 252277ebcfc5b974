"""Vector groups against brute force, and page texts from pages made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np

from delaycast.llm import pages, vectors


def test_vector_groups_equal_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((20, 32))
    rows = [(i, (centres[i % 20] + 0.08 * random.standard_normal(32)).tolist(), i % 2) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 32, 0), (204, [float("nan")] * 32, 0)]
    got = {r.vec_id: r for r in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:201]}
    links = {i: [j for j in unit if j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98] for i in unit}
    assert sum(got[i].n_links for i in unit) >= 0.95 * sum(map(len, links.values()))
    assert all(got[i].n_links <= len(links[i]) for i in unit)
    assert got[200].component_id == got[0].component_id == 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(201, 205))


def test_vectors_keep_their_groups_when_ids_are_texts_or_come_again(spark, monkeypatch):
    # small blocks, so that pairs of blocks are compared too
    monkeypatch.setattr(vectors, "BLOCK", 8)
    settle, plans = vectors.settle, []
    monkeypatch.setattr(vectors, "settle", lambda df: plans.append(df._jdf.queryExecution().toString()) or settle(df))
    random = np.random.default_rng(2)
    centres = random.standard_normal((3, 16))
    rows = [(f"v{i:02d}", (centres[i % 3] + 0.001 * random.standard_normal(16)).tolist(), "x") for i in range(60)]
    table = spark.createDataFrame(rows + rows[:3], "vec_id string, embedding array<float>, label string")
    got = vectors.near_vectors(table).collect()
    assert any("FlatMapGroupsInArrow" in plan for plan in plans)
    assert len(got) == 69 and {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        f"v{i:02d}": (20, f"v{i % 3:02d}", i < 3) for i in range(60)}
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_buckets_with_the_same_vectors_are_compared_once(spark):
    rows = [(1, [7, 7, 7]), (2, [7, 7, 7]), (3, [8, 7, 9]), (4, [8, 6, 5])]
    placed = "first", "'x' as label", "8 as size", "posexplode(buckets) as (table, bucket)"

    def shared(rows):
        distinct = spark.createDataFrame(rows, "first long, buckets array<long>")
        found = vectors._shared_buckets(distinct, distinct.selectExpr(*placed)).collect()
        return {(r.table, r.bucket, r.n) for r in found}

    assert shared(rows) == {(0, 7, 2), (0, 8, 2), (1, 7, 3)}
    # one id with two vectors
    assert shared([*rows, (4, [1, 2, 3])]) == {(0, 7, 2), (0, 8, 2), (1, 7, 3), (2, 7, 2)}


def test_page_text_leaves_out_template_and_markup(spark):
    notice = "<div>We use cookies</div>"
    html = [
        f"<head><title>T</title></head><body><nav>Menu</nav>{notice}<article><h1>A &amp; b</h1><p>Body <b>te</b>xt<br>end"
        "<div class='ad'>Buy</div></article><div id=comments>Nice</div><footer>F</footer>",
        f"<body>{notice}<p>First   own text</p><p>Foot line</p>", f"<body>{notice}<p>Second own text</p><p>Foot line</p>", None,
    ]
    rows = [(i, f"http://h.example/a/{i}", h) for i, h in enumerate(html)]
    got = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {0: "A & b Body text end", 1: "First own text", 2: "Second own text", 3: ""}


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(300):
        one, other = (draw.choices("abcdefgh"[: draw.randint(1, 8)], k=draw.randint(0, 25)) for _ in range(2))
        length = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
        for i, a in enumerate(one):
            for j, b in enumerate(other):
                length[i + 1][j + 1] = length[i][j] + 1 if a == b else max(length[i][j + 1], length[i + 1][j])
        found = sorted(pages.common_lines(one, other))
        rest = iter(other)
        assert len(found) == length[-1][-1] and all(one[i] in rest for i in found)


def test_shared_lines_choose_the_content():
    # pages made up for the test: the marked article is a notice that every page of the site shows
    notice = "<article>Our shop is closed on Monday and opens again on Tuesday</article>"
    page = lambda text: pages.text_lines(f"<body><p>Home</p>{notice}<div><p>{text}</p><p>Imprint</p></div>")
    assert pages.main_text(page("The first story"), [page("The second one"), page("A third")]) == "The first story"
    # without neighbours, or with a copy only, markup decides
    assert pages.main_text(page("A story"), []) == pages.main_text(page("A story"), [page("A story")]) == notice[9:-10]
    assert pages.main_text([], [page("A")]) == ""


def test_copies_are_compared_with_the_next_different_page(spark):
    html = [f"<p>Menu and search</p><p>Story {i // 3}</p><p>Imprint and contact</p>" for i in range(9)]
    rows = [(i, f"http://h.example/{i}", h, "x") for i, h in enumerate(html)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)
    assert {r.page_id: r.text for r in pages.extract_main_text(table).collect()} == {i: f"Story {i // 3}" for i in range(9)}
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_pages_with_many_equal_cells_are_quick():
    table = pages.text_lines("<table>" + "<tr><td>0</td></tr>" * 10_000 + "</table><p>Own text</p>")
    other = pages.text_lines("<table>" + "<tr><td>0</td></tr>" * 10_000 + "</table>")
    began = time.process_time()
    assert pages.main_text(table, [other]) == "Own text"
    assert time.process_time() - began < 1
