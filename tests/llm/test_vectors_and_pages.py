"""Near-duplicate vectors against brute force, and main texts of made-up pages."""

from __future__ import annotations

import numpy as np

from rackbook.llm import neighbours, pages


def test_vector_links_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 32))
    x = np.concatenate([centres + 0.12 * rng.standard_normal(centres.shape) for _ in range(8)] + [centres[:1]] * 5)
    rows = [(i, [float(v) for v in row], int(i % 2)) for i, row in enumerate(x)]
    rows += [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, rows[0][1], None), (904, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.arange(len(x)) % 2
    linked = (unit @ unit.T >= 0.93) & (same[:, None] == same)
    np.fill_diagonal(linked, False)
    for block in (neighbours.BLOCK, 40):  # the second splits full filters
        monkeypatch.setattr(neighbours, "BLOCK", block)
        got = {r.vec_id: r for r in neighbours.near_duplicates(df).collect()}
        found = np.array([got[i].n_links for i in range(len(x))])
        assert (found <= linked.sum(1)).all() and found.sum() >= 0.95 * linked.sum()
        assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 905))
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_main_text_leaves_furniture_out(spark):
    page = ("<html><head><title>T</title><script>var a='</p><p>no';</script></head><body><header>Top</header><nav><ul><li>Menu</ul></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; shoulders</h1><p>One <b>bold</b>\n word<p>Two&eacute;"
            "<div class=ad>Buy</div></article><section id=comments><p>First!</section><footer>End</footer>")
    plain = "<body><div class=x><p>Tagline of the site</p></div><div><p>Story {}</p></div></body>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/3", ""), (4, "x", "just text")]
    rows += [(10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(8)]
    got = {r.page_id: r for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "Head & shoulders\nOne bold word\nTwoé"
    assert [got[i].text for i in (2, 3, 4)] == ["", "", "just text"]
    assert all(got[10 + i].text == f"Story {i}" for i in range(8))
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_names_of_elements_around_the_article_do_not_hide_it():
    story = "<article><p>One <img class='social-icon'>two</p><p>Three<wbr class=ad> four</p><div class='ad'>Buy</div></article>"
    comments = "<section class=comments><article class=comment><p>First!</p></article></section>"
    for around in ("<body class='has-sidebar'>{}", "<body class=sidebar>{}", "<div class='comments-open'>{}</div>", "<div class=social>{}</div>"):
        assert pages.main_text(around.format(story), set()) == "One two\nThree four"
        assert pages.main_text(around.format(story) + comments, set()).startswith("One two\nThree four")
    assert pages.main_text(f"<main><p>Story</p>{comments}</main>", set()) == "Story"
    assert pages.main_text("<div class='has-sidebar'><p>Plain <img class=share> story</p></div>", set()) == "Plain story"


def test_few_very_large_rows_are_not_broadcast(spark):
    from rackbook.llm.common import broadcast_if_small
    rows = spark.range(3).selectExpr("id", "repeat('x', 1000) AS text")
    marked = [broadcast_if_small(rows, limit=n)._jdf.queryExecution().analyzed().toString().startswith("ResolvedHint") for n in (4000, 2000)]
    assert marked == [True, False]
