"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from ledgerview.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home page of the site</a></header><nav><ul><li><a href="/a">Menu entry</a></li></ul></nav>
<div class="ad">Buy this now, it is a very long advert with many words in it.</div><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p><b>First  paragraph<br>goes on.<p>Second &lt;one&gt;, with <a href="/x">a link</a>
 inside.</p><form><label>Your mail</label></form><ul><li>Item one<li>Item two</ul></article>
<aside>Read more elsewhere</aside><section id="comments"><p>Reader: I do not agree at all with this article.</p></section>
<footer>&copy; somebody</footer></body></html>"""


def test_article_only():
    expected = "A & B\nFirst paragraph goes on.\nSecond <one>, with a link inside.\nItem one\nItem two"
    assert main_text(PAGE) == expected


def test_densest_part_without_an_article_element():
    text = "<p>" + "Plain sentences make a text dense. " * 5 + "</p>"
    links = "".join(f"<li><a href='{i}'>Some link {i}</a></li>" for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div>{text * 3}</div></body>"
    assert main_text(page).count("\n") == 2 and "link" not in main_text(page)


def test_all_dense_parts_without_an_article_element():
    paragraphs = lambda name: "".join(f"<p>{name} {i}: plain sentences make a text dense, as here.</p>" for i in range(5))
    links = "<ul>" + "".join(f"<li><a href='{i}'>Some link {i}</a></li>" for i in range(9)) + "</ul>"
    page = f"<body>{links}<div id=post><h1>Title</h1><div class=text>{paragraphs('A')}</div></div></body>"
    assert main_text(page).split("\n")[0] == "Title" and main_text(page).count("\n") == 5
    sections = "".join(f"<div><h2>Part {n}</h2>{paragraphs(n)}</div>" for n in "ABC")
    text = main_text(f"<body>{links}<div id=post><h1>Title</h1>{sections}{links}</div></body>")
    assert text.count("plain sentences") == 15 and text.startswith("Title\nPart A\n") and "link" not in text


def test_titles_that_sound_like_furniture():
    parts = """<h2 id="social-structure">Social structure</h2><h2 id="search">Search</h2>
<section id="related-work"><p>Others.</p></section><section id="search-methods"><p>Ways.</p></section>
<div class="ad-free text"><p>Free.</p></div>"""
    furniture = """<div class="related-posts"><p>More</p></div><div id="site-footer"><p>End</p></div><div class="box share">Share</div>"""
    assert main_text(f"<article>{parts}{furniture}</article>") == "Social structure\nSearch\nOthers.\nWays.\nFree."


@pytest.mark.parametrize("form", [
    "<article>{text}{menu}{text}</article>", "<div>{text}{menu}</div>", "<div>{menu}{text}</div>", "{menu}{text}",
    "<div><div>{menu}</div><div>{text}{menu}</div></div>",
])
def test_unmarked_menus_go_by_density(form):
    text = "<p>Plain sentences make a text dense, <a href='/x'>even with a link</a> or two.</p>" * 4
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>Entry {i}</a></li>" for i in range(12)) + "</ul>"
    found = main_text("<body>" + form.format(text=text, menu=menu) + "</body>")
    assert "Entry" not in found and found.count("even with a link or two.") == 4 * form.count("{text}")


def test_all_article_content_stays():
    page = """<article><header><h1>T</h1><p>A <b>lead</b>.</p></header><p>Formula <math><mi>x</mi><mo>=</mo><mn>1</mn>
<annotation>x=1</annotation></math> here</p><ul><li><a href="/a">The only source</a></li></ul></article>"""
    assert main_text(page) == "T\nA lead.\nFormula x=1 here\nThe only source"


@pytest.mark.parametrize("tag", ["<span>", "<div>", "<b><p>", "<i></u>"])
def test_many_unclosed_tags_take_linear_time(tag):
    start = time.process_time()
    assert main_text("<body>" + f"{tag}w " * 100_000).split() == ["w"] * 100_000
    assert time.process_time() - start < 60


def test_odd_pages(spark):
    odd = [None, "", "   ", "plain words", "<p>open", "<", "</div></p>", "<div>" * 3000 + "deep", "<script>x", "<p>" + "long " * 50_000]
    rows = [(i, "u", h, "x") for i, h in enumerate(odd)] + [(None, None, "<p>a</p>", "x")] * 2
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = extract_main_text(df).collect()
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    texts = {r["page_id"]: r["text"] for r in got}
    assert [texts[i] for i in range(9)] == ["", "", "", "plain words", "open", "<", "", "deep", ""]
    assert texts[None] == "a" and len(texts[9]) == 249_999
    assert extract_main_text(df.limit(0)).count() == 0
