from __future__ import annotations

import pytest

from cartwheel.llm.main_text import Page, densities, extract_main_text, main_text

ARTICLE = "<h1>A title</h1><p>First &amp; <b>bold</b>\n  words.<p>Second, with <a href='/x'>a link</a> in it.</p>"
TEXT = "A title\nFirst & bold words.\nSecond, with a link in it."


# All pages here are made up for the tests.
@pytest.mark.parametrize("page", [
    f"<html><body><nav><ul><li><a href=/>Home</a></ul></nav><article>{ARTICLE}</article><footer>&copy; me</footer>",
    f'<body><div class="wrap"><div id="content">{ARTICLE}</div><div class="sidebar-left">About us</div></div>',
    f"<form id=page><main>{ARTICLE}</main><input type=text><select><option>One</select></form>",
    f"<header>Site name</header><article><header>{ARTICLE}</header><section class=comments><p>I agree</section>",
    f"<script>if (a < b) document.write('<p>no</p>')</script><style>p > a {{}}</style>{ARTICLE}<!-- <p>gone</p>",
])
def test_only_the_article_stays(page):
    assert main_text(page) == TEXT


def test_density_finds_the_article_among_unnamed_blocks():
    links = "".join(f"<li><a href=/{i}>Page number {i}</a></li>" for i in range(20))
    story = "".join(f"<p>{f'Sentence {i} of the story. ' * 8}</p>" for i in range(6))
    text = main_text(f"<div><ul>{links}</ul></div><div><div>{story}</div></div><div><a href=/>Back to the top</a></div>")
    assert text.count("\n") == 5 and "Page number" not in text and "Back" not in text


def test_links_lower_the_density():
    page = Page("<p>one two three four</p><p><a href=/>one two three four</a></p>")
    density, sums = densities(page)
    assert density[1] > density[2] and sums[0] >= density[1] + density[2]


def test_sections_of_different_density_stay_together():
    long, short = "<p>" + "many words here " * 30 + "</p>", "<p>Few.</p>"
    text = main_text(f"<article><section>{long * 3}</section><section>{short}</section></article>")
    assert text.endswith("\nFew.") and text.count("\n") == 3


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), (" \n", ""), ("<", "<"), ("no markup", "no markup"), ("<p>open", "open"),
    ("<p>a</div></p></p>b", "a\nb"), ("<div class='x>quote never closed", "quote never closed"), ("&lt;p&gt;&nbsp;x", "<p> x"),
    ("<div>" * 20000 + "deep", "deep"), ("<p>" + "word " * 300000, ("word " * 300000).strip()),
    ("<nav>only a menu</nav>", "")])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_broken_markup_takes_linear_time():
    for piece in ("<", "<!--", "<a '", '<p class="', "</div>", "<script>", "<li>"):
        main_text(piece * 100000)


def test_rows_are_independent(spark):
    pages = spark.createDataFrame([(1, f"<p>{i % 2}</p>", "old") for i in range(4)] + [(1, None, None)],
                                  "page_id long, html string, text string")
    assert sorted(r["text"] for r in extract_main_text(pages).collect()) == ["", "0", "0", "1", "1"]
    assert extract_main_text(pages).columns == pages.columns
    assert extract_main_text(pages.limit(0)).count() == 0
