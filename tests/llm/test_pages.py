import gzip
import io
from hashlib import sha256

import pytest

from fareflow.llm.html import extracted, main_text
from fareflow.llm.warc import archived, read_records, record

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class=ad>Buy now and save a lot of money on things</div>
<article><header><h1>Title &amp; more</h1></header><p>First   para&shy;graph with <b>bold</b>
text that is long enough to look like an article.<br><p>Second one, still open <ul><li>A point</li></ul><p>End.</p>
<form><input value=x> Name <button>Send</button></form></article>
<section id="comments"><p>A reader says that this is a very good article, really.</p></section>
<aside>More</aside><footer>&copy; 2020</footer></body></html>"""


def test_the_article_is_kept_whole_and_nothing_else():
    assert main_text(PAGE).split("\n") == [
        "Title & more", "First para\xadgraph with bold text that is long enough to look like an article.", "Second one, still open", "A point", "End.",
    ]


def test_pages_without_an_article_element():
    body = "<p>A long paragraph of running text that goes on for quite a while.</p>" * 3
    html = f"<body><div id=top><a href=1>One</a><a href=2>Two</a><a href=3>Three</a><a href=4>Four</a></div><div><h1>Head</h1>{body}<p>Bye.</p></div>"
    lines = main_text(html).split("\n")
    assert lines[0] == "Head" and lines[-1] == "Bye." and len(lines) == 5


@pytest.mark.parametrize("html", [
    "<article><p class=notice>Note<p>Body text.</article>",
    "<article><p class=notice>Note<div>Body text.</div></article>",
    "<article><ul><li class=share>Share<li>Body text.</ul></article>",
    "<article><dl><dt class=ad>Buy<dd>Body text.</dl></article>",
    "<article><table><tr><td class=ad>Buy<td>Body text.</table></article>",
    "<article><table><tr class=ad><td>Buy<tr><td>Body text.</table></article>",
    "<article><div><svg class=icon />Body text.</div></article>",
])
def test_left_out_elements_without_an_end_tag_end_where_html_ends_them(html):
    more = "<p>More of the same article, in a paragraph that is long enough.</p>"
    assert main_text(html.replace("</article>", more + "</article>")).split("\n") == ["Body text.", more[3:-4]]


@pytest.mark.parametrize("start, end", [
    ("<div class='elementor-widget-container'>", "</div>"),
    ("<div class='content has-sidebar'><article>", "</article></div>"),
    ("<form action=page.aspx><div class='layout-with-nav'><main>", "</main></div></form>"),
    ("<article><div class='widget text'>", "</div></article>"),
])
def test_wrappers_with_listed_words_keep_their_article(start, end):
    text = [f"Paragraph {i} of an article that is long enough to be running text." for i in range(4)]
    beside = "<div class=sidebar>Popular today</div><div id=comments><article class=comment>I like this very much.</article></div>"
    body = "".join(f"<p>{t}</p>" for t in text)
    assert main_text(f"<body>{start}{body}{end}{beside}</body>").split("\n") == text


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 2), (3, "u", "just text & more", 3), (3, "u", "just text & more", 3), (None, "u", "<p>a</b></div></p>&#x41;<", 4), (5, "u", "<script>never closed <p>x", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    out = sorted(((r.page_id or 0), r.text) for r in extracted(pages).collect())
    assert out == [(0, "a\nA<"), (1, ""), (2, ""), (3, "just text & more"), (3, "just text & more"), (5, "")]
    assert extracted(pages.limit(0)).count() == 0


def test_archives_return_what_was_written(spark):
    long = "ü" * 60
    rows = [(4, "http://a/", long, 1), (2, "http://b/\n", long, 1), (9, None, "short", 1), (7, "c", "short", 1), (8, "d", None, 1), (None, "e", long, 1), (2, "http://b/\n", long, 1)]
    out = archived(spark.createDataFrame(rows, "page_id long, url string, html string, digest int")).collect()
    digest = {k: sha256(k.encode()).hexdigest() for k in (long, "short", "")}
    found = sorted(((r.page_id or 0), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and r.payload.decode()) for r in out)
    assert found == [
        (0, 120, digest[long], "response", None, long), (2, 120, digest[long], "response", None, long), (2, 120, digest[long], "response", None, long),
        (4, 120, digest[long], "revisit", 2, None), (7, 5, digest["short"], "response", None, "short"),
        (8, 0, digest[""], "response", None, b""), (9, 5, digest["short"], "response", None, "short"),
    ]
    assert archived(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_damaged_archives_are_errors():
    good = record(1, "u", b"payload", sha256(b"payload").hexdigest(), None, False, "2020-01-01T00:00:00Z")
    assert len(list(read_records(io.BytesIO(good + good)))) == 2
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(good + good[:-20])))
    for before, after in ((b"payload\r\n", b"paYload\r\n"), (b"payload\r\n", b"payload and more\r\n")):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(gzip.compress(gzip.decompress(good).replace(before, after)))))
