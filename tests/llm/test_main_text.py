"""Article extraction from small pages written for these tests."""

from __future__ import annotations

import time

from coderank.llm.main_text import extract_main_text, main_text

LONG = "This is a sentence of the article, with commas, and it goes on for quite some time, as articles do."


def page(body: str) -> str:
    return f"<html><head><title>Title</title><style>p{{x:1}}</style></head><body>{body}</body></html>"


def test_only_the_article_is_kept():
    html = page(f'''<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
        <article><h1>Head</h1><p>{LONG}<p>Short &amp; sweet&nbsp;\n end<script>var t="</p>"</script></p><form><p>{LONG}</p></form>
        <section id="comments"><p>{LONG}</p></section></article><div class="sidebar"><p>{LONG}</p></div><footer><p>{LONG}</p></footer>''')
    assert main_text(html) == f"Head\n{LONG}\nShort & sweet end"


def test_sections_and_siblings_without_an_article_element():
    html = page(f'<div><a href="1">{LONG}</a></div><div id="text"><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div>')
    assert main_text(html).split("\n") == [LONG] * 3


def test_an_article_in_a_wrapper_named_after_its_sidebar():
    side = f'<div class="sidebar"><p>{LONG}</p></div>'
    for text in (f"<article><p>{LONG}</p><p>End.</p></article>", f"<main><p>{LONG}</p><p>End.</p></main>", f"<div><p>{LONG}</p><p>{LONG}</p><p>End.</p></div>"):
        for name in ("content-sidebar-wrap", "site has-sidebar"):
            found = main_text(page(f'<div class="{name}">{text}{side}</div>')).split("\n")
            assert found == [LONG] * text.count(LONG) + ["End."]


def test_comments_longer_than_the_article_are_left_out():
    comments = f'<div id="comments"><article class="comment">{f"<p>{LONG}</p>" * 5}</article></div>'
    for text in (f"<article><p>{LONG}</p>{comments}</article>", f"<article><p>{LONG}</p></article>{comments}", f"<div><p>{LONG}</p></div>{comments}"):
        assert main_text(page(text)) == LONG
        assert main_text(page(f'<div class="has-sidebar">{text}</div>')) == LONG


def test_bare_paragraphs_and_headings_beside_the_best_element():
    html = page(f'''<div><h1>Head</h1><p>Lead {LONG}</p><div>{f"<p>{LONG}</p>" * 10}</div><p>The end.</p><p><a href="/">{LONG}</a></p>
        <p>Tags</p><h2>More</h2></div>''')
    assert main_text(html).split("\n") == ["Head", f"Lead {LONG}"] + [LONG] * 10 + ["The end."]


def test_broken_markup():
    assert main_text(f"<article><p><b>One<br>two<p>three</i></div><ul><li>four<li>five</article><p") == "One two\nthree\nfour\nfive"
    assert main_text("<p>just text") == "just text"
    assert main_text("plain, without markup") == "plain, without markup"
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (2, "u", "", 2), (3, "u", "<nav>x</nav>", 3), (3, "u", "<nav>x</nav>", 3)],
                                  "page_id long, url string, html string, text int")
    assert [tuple(r) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(1, None, ""), (2, "u", ""), (3, "u", ""), (3, "u", "")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_broken_pages():
    # Made up for the test: marked sections, comments without an end, unclosed and very deeply nested elements.
    assert main_text(page(f"<article><p>{LONG}</p><![foo]><![if !IE]><p>End.</p><![endif]></article>")) == f"{LONG}\nEnd."
    assert main_text(page(f"<article><p>{LONG}</p><!-- note <p>{LONG}</p></article>")) == LONG
    began = time.perf_counter()
    assert main_text(page("<div>" * 50_000 + f"<p>{LONG}</p>" + "</div>" * 50_000)) == LONG
    assert time.perf_counter() - began < 10
