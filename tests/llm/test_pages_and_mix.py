"""Main text of made-up pages, and the mixture's promise."""

from __future__ import annotations

from collections import Counter

import pytest

from voltaic.llm.page_text import PageParser, extract_text, main_text, template_candidates
from voltaic.llm.source_mix import mix_sources, place_pieces, schedule


def test_marked_parts_go():
    page = """<header><h1>Site</h1></header><nav>m</nav><div class="cookie-notice">c</div><article><h1>A &amp; B</h1><p>one<br>two
    <b>x</b>y<p>three<div class="comments"><p>no</p></div><aside>no</aside><span class="ad">no</span></article><footer>f</footer>"""
    assert main_text(PageParser.read(page), ()) == "A & B one two xy three"


@pytest.mark.parametrize("name", ["has-sidebar", "content-with-sidebar", "no-comments", "search-result", "share-price", "sidebar", "widget main"])
def test_whatever_holds_the_article_stays(name):
    page = f"<div class='{name}'><article><p>Kept text<div class='comment-list'>no</div></article><div id=cookie-notice>no</div></div>"
    assert main_text(PageParser.read(page), ()) == "Kept text"


def test_teasers_do_not_replace_an_unmarked_story():
    page = "<div><p>A whole story</p></div><div class=related><article>Teaser</article></div>"
    assert main_text(PageParser.read(page), ()) == "A whole story"


def test_deep_pages_take_linear_time():
    page = PageParser.read("<div>x</b>" * 100_000)
    assert len(template_candidates(page)) == 100_000 and main_text(page, {1}).count("x") == 100_000


def test_menu_of_one_section_goes_on_a_large_site(spark):
    menu = "<ul><li>Line one<li>Line two</ul>"
    rows = [(i, f"http://a.example/{i}", f"<body>{menu if i % 20 == 0 else ''}<div>Story {i}</div>") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {i: f"Story {i}" for i in range(400)}


def test_template_of_a_site_goes(spark):
    box = "<div><p>Read our daily letter</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<body>{box}<div><p>Story number {i}</p></div>") for i in range(8)]
    rows += [(8 + i, f"http://b.example/{i}", "<body><div><p>One text in many copies</p></div>") for i in range(8)]
    rows += [(16, None, None), (17, "no address", ""), (18, "http://c.example", "<p>cut <b")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [texts[i] for i in range(8)] == [f"Story number {i}" for i in range(8)]
    assert {texts[i] for i in range(8, 16)} == {"One text in many copies"} and texts[16] == texts[17] == "" and texts[18].startswith("cut")
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("turns", [{"a": 1}, {"a": 5, "b": 3, "c": 1}, {"a": 1, "b": 1, "c": 1}, {"a": 997, "b": 1, "c": 2}])
def test_schedule_stays_within_one_piece(turns):
    seen = Counter()
    for turn, source in enumerate(schedule(turns), 1):
        seen[source] += 1
        assert all(abs(seen[s] - turn * n / sum(turns.values())) < 1 for s, n in turns.items())
    assert dict(seen) == turns


@pytest.mark.parametrize("weights", [
    {"hot": 0.41, **{f"s{i}": 0.59 / 20 for i in range(20)}}, {f"s{i}": 1 + i % 7 * 0.3 for i in range(2000)}, {"a": 2**0.5, "b": 3**0.5, "c": 1e-3},
])
def test_mixture_never_strays_from_its_targets(spark, weights):
    total = sum(weights.values())
    stretch = max(40, round(total / min(weights.values())) + 1)
    pieces = {s: int(100 * stretch * w / total) + 2 for s, w in weights.items()}
    turns = place_pieces(spark, pieces, weights, stretch).toPandas().sort_values("turn")
    turns = turns[turns["turn"] < 100 * stretch]
    assert list(turns["turn"]) == list(range(100 * stretch))
    share = turns["source"].map(weights) / total
    after = turns["piece"] + 1 - share * (turns["turn"] + 1)  # a source strays most just after a piece and just before the next
    before = turns["piece"] - share * turns["turn"]
    assert after.abs().max() < 2 and before.abs().max() < 2  # pieces, so less than one block


def test_mixture_keeps_all_and_follows_weights(documents):
    sources = ["a"] * 300 + ["b"] * 100 + [None] * 5
    rows = mix_sources(documents(["t"] * 405, source=sources), {"a": 1, "b": 1, "none": 9}, block_rows=2, turns=30, slice_rows=50)
    rows = rows.orderBy("turn", "slot").collect()
    assert sorted(r.doc_id for r in rows) == list(range(405))
    first = Counter(r.source for r in rows[:15])
    assert abs(first["a"] - first["b"]) <= 4
    assert mix_sources(documents([], source=[])).count() == 0
