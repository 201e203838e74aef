"""Articles are found whole in pages of several layouts. All pages are made up for the tests."""

from __future__ import annotations

import re
from html import unescape

from lakemart.llm.main_text import extract_main_text, main_text
from tests.llm.rows import sentence

A, B, C = sentence(1, 60), sentence(2, 8), sentence(3, 90)
MENU = "<nav><ul>" + "".join(f"<li><a href=/{i}>Topic {i}</a>" for i in range(9)) + "</ul></nav>"


def test_what_surrounds_the_article_is_left_out():
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body>
    <header><p>{sentence(9, 30)}</p></header>{MENU}<!-- <p>no</p> --><div class="ad">Buy</div>
    <article><header><h1>Title &amp; more</h1></header><p>{A}<p><b>{B}<br></b> and&nbsp;<i>so</i>
    on</p><aside>{A}</aside><form><p>Name</form><ul><li>one<li>two</ul><div>{C}</div></article>
    <div id="comments"><p>{sentence(4, 200)}</p></div><footer>&copy; me</footer>"""
    assert main_text(page) == f"Title & more\n{A}\n{B} and so on\none\ntwo\n{C}"


def test_density_finds_an_article_without_labels():
    links = "".join(f"<p><a href=/{i}>{sentence(i, 6)}</a></p>" for i in range(40))
    page = f"<body><div>{links}</div><div><div><p>{A}</p><p>{B}</p><p>{C}</p></div></div><div>small print</div>"
    assert main_text(page) == f"{A}\n{B}\n{C}"


def test_labels_and_forms_around_the_whole_page_do_not_hide_the_article():
    inner = f'{MENU}<div><p>{A}</p><p>{C}</p></div><div class="share">Tell a friend</div>'
    for start, end in (('<div class="content has-sidebar">', "</div>"), ("<form id=page>", "</form>"),
                       ('<form><div class="search-result">', "</div></form>")):
        assert main_text(f"<body>{start}{inner}{end}<p>small print</p></body>") == f"{A}\n{C}"


def test_an_article_in_several_parts_is_whole():
    parts = f"<div><p>{A}</p><p>{C}</p></div><div><p>{sentence(5, 70)}</p><p>{sentence(6, 50)}</p></div>"
    page = f"<body>{MENU}{parts}<div>small print</div><div><a href=/x>{A}</a></div></body>"
    assert main_text(page) == f"{A}\n{C}\n{sentence(5, 70)}\n{sentence(6, 50)}"


def test_labels_inside_the_article_do_not_remove_its_text():
    page = f"""<body>{MENU}<article><p>{A}</p><section id="related-work"><h2>Related</h2><p>{C}</p></section>
    <p class="form-factor">{B}</p><div class="related-posts"><ul><li><a href=/1>{B}</a><li><a href=/2>{B}</a>
    </ul></div><div class="share-buttons">Send</div><div class="comment-thread"><p>{C}</p></div></article></body>"""
    assert main_text(page) == f"{A}\nRelated\n{C}\n{B}"


def test_articles_of_the_whole_table_match_a_plain_walk(spark, sf001):
    """The pages hold one article element each; all of its text is its main text."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    for row in pages.collect():
        inner = re.search(r"<article>(.*)</article>", row["html"], re.S)[1]
        inner = re.sub(r"<(script|style|aside|form|nav|footer)\b.*?</\1>", "\n", inner, flags=re.S)
        want = unescape(re.sub(r"<[^>]*>", " ", inner)).split()
        assert found[row["page_id"]].split() == want


def test_broken_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<script>x") == ""
    assert main_text("just text &lt;b&gt;") == "just text <b>"
    assert main_text("</p></div><p>a < b<p>c") == "a < b\nc"
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_rows_pass_through(spark):
    pages = spark.createDataFrame(
        [(1, None, "x"), (2, f"<p>{A}", "y"), (2, f"<p>{A}", "y")], "page_id long, html string, text string")
    rows = sorted(extract_main_text(pages).collect())
    assert [tuple(r) for r in rows] == [(1, "", 0), (2, A, len(A)), (2, A, len(A))]
    assert extract_main_text(pages.limit(0)).count() == 0
