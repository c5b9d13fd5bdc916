"""Main text of made-up pages."""

from __future__ import annotations

import time

from dayport.llm.pages import extract_text, page_lines, shared_lines

SCHEMA = "page_id long, url string, html string, text string"


def lines(html: str) -> list[str]:
    return [line for line, _ in page_lines(html)]


def test_blocks_and_references():
    assert lines("<p>a &lt;b&gt;\n  &amp;&nbsp;c<b>d</b><br>e<p>f<li>g<td>h") == ["a <b> & cd e", "f", "g", "h"]
    assert lines('<title>t</title><script>var x = "</p>";</script><!-- <p>no --><style>p{}</style>yes') == ["yes"]
    assert lines("a < b and <unclosed") == ["a < b and <unclosed"]


def test_markup_rules_out_what_is_no_article():
    html = """<header><h1>Site</h1></header><nav><p>menu</nav><div class="cookie-notice">ok?</div>
      <article><header><h1>Head</h1></header><p>Text<aside>more</aside><p class="ad">buy<p>end
      <form><input>send</form><section id="comments"><p>first!</section></article><footer>(c)</footer>"""
    assert lines(html) == ["Head", "Text", "end"]


def test_sections_of_an_article_stay():
    html = """<article><section id="discussion"><h2>Discussion</h2><p>We found <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</section>
      <section id="comments"><p>first!</section></article>"""
    assert lines(html) == ["Discussion", "We found x=2."]


def test_broken_pages_take_seconds():
    start = time.monotonic()
    for piece in ("<a ", '<a "', "<a '", "<!", "</", "<div></p>", "<p", "<!-", "<script", "<div x='"):
        page_lines(piece * (1_000_000 // len(piece)))
    page_lines("<div>" * 100_000 + "</p>" * 100_000)
    assert time.monotonic() - start < 60


def test_longest_common_subsequence():
    assert shared_lines(list("abcbd"), list("xbbcda")) == {1, 3, 4} or shared_lines(list("abcbd"), list("xbbcda")) == {1, 2, 4}
    assert shared_lines([], ["a"]) == set()


def test_neighbours_show_the_template(spark):
    rows = [
        (i, f"http://H.example/news/{i}", f"<div>Welcome</div><div>Story {i} begins.</div><div>It ends.</div><div>Call us</div>", "x")
        for i in range(10, 16)
    ]
    rows += [(1, None, None, "x"), (2, "http://other.example/", "", None), (3, "http://h.example/news/9", "<main><p>Call us</main>", "x")]
    pages = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[1] == got[2] == "" and got[3] == "Call us"
    # All pages have "It ends." too, so it counts as the template's.
    assert sum(got[i] == f"Story {i} begins." for i in range(10, 16)) >= 4
    assert extract_text(pages.where("false")).collect() == []


def test_short_story_in_a_large_template(spark):
    template = "".join(f"<div>Template {i}</div>" for i in range(8))
    stories = {i: f"<div>Story {i // 3}.</div><div>More of {i // 3}.</div>" for i in range(10, 40)}
    # Three copies of each story stand next to each other.
    rows = [(i, f"http://h.example/{i}", template + story, None) for i, story in stories.items()]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()}
    assert got == {i: f"Story {i // 3}.\nMore of {i // 3}." for i in stories}
