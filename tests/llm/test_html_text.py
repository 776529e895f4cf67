"""Main text of made-up pages."""

import time

import pytest
from pyspark.sql import functions as F

from starmart.llm import html_text
from starmart.llm.html_text import blocks_of, extract_text


def extracted(spark, pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_single_pages(spark):
    pages = {
        '<body><nav><a href="/">Home</a></nav><article><h1>T &amp; U</h1><p><b>a <i>b</i>\n c<br><p>d&#233;</article><footer>f</footer>': "T & U\na b c\ndé",
        '<div class="cookie-notice">ok?</div><div id=main><p>text<script>if (a<b) "</p>"</script> more</div><section id="comments"><p>first!</section>': "text more",
        "<header>Site</header><main><header><h1>Title</h1></header>x<form>name</form><aside>y</aside></main>": "Title\nx",
        "1 < 2 <!-- no -->&lt;b&gt;": "1 < 2 <b>",
        "<p>open <!-- never closed": "open",
        "": "",
        None: "",
        "<style>p{}</style>": "",
        "<div>" * 3000 + "deep": "deep",
    }
    found = extracted(spark, [(None, html) for html in pages])
    assert [found[i] for i in range(len(pages))] == list(pages.values())


def test_branch_repeated_over_a_site_goes(spark):
    page = lambda i: f"<body><div><div class=x>All about owls</div><div class=y><p>Story {i}</p><p>The end</p></div></div>"
    site = [("http://s.org/%d" % i, page(i)) for i in range(20)]
    copies = [("http://c.org/%d" % i, page(1)) for i in range(20)]
    found = extracted(spark, site + copies + [("http://d.org/", page(1))])
    assert all(found[i] == f"Story {i}\nThe end" for i in range(20))
    assert {found[i] for i in range(20, 41)} == {"All about owls\nStory 1\nThe end"}


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_names_that_only_contain_a_word_keep_their_text(spark):
    """Made-up pages: names count as a whole, never for the page itself, and inside a line too."""
    pages = {
        '<body class="single no-sidebar"><p>a</p></body>': "a",
        '<body class="comments-open"><p>b</p></body>': "b",
        '<div class="market-share"><p>c</p></div>': "c",
        '<p>d <span class="advert">Buy now</span> e</p><div id="site-footer">f</div>': "d e",
        '<html class="menu"><main class="widget"><p>g</p><div class="comment-list"><p>h</p></div></main></html>': "g",
        '<article><p>i</p><article class="comment"><p>j</p></article></article>': "i",
        '<div>k<span class="ad">l<div>m</div></span></div>n': "k\nn",
    }
    found = extracted(spark, [(None, html) for html in pages])
    assert [found[i] for i in range(len(pages))] == list(pages.values())


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_rare_notice_goes_on_a_large_site(spark, monkeypatch, most_sent):
    """Made-up site: an unnamed notice on a twentieth of its pages, and an unnamed list of ever different links."""
    monkeypatch.setattr(html_text, "MOST_SENT", most_sent)
    notice = "<section><div>We moved to a new office</div></section>"
    links = lambda i: f"<ul>{''.join(f'<li><a href=/{k}>Link {i} {k}</a></li>' for k in range(3))}</ul>"
    page = lambda i: f"<body>{links(i)}<div>{notice if i % 20 == 0 else ''}{''.join(f'<p>Story {i} part {k}</p>' for k in range(1 + i % 5))}</div></body>"
    found = extracted(spark, [("http://large.org/%d" % i, page(i)) for i in range(200)])
    assert all(found[i] == "\n".join(f"Story {i} part {k}" for k in range(1 + i % 5)) for i in range(200))


def test_repeated_rows_and_clashing_names(spark):
    rows = [(1, "http://a.org", "<p>x", "a", "b", "c", "d")] * 2 + [(None, None, "<p>y", "a", "b", "c", "d")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string, row string, blocks string"))
    assert sorted(tuple(r) for r in found.select(F.coalesce("page_id", F.lit(0)), "text", "n_chars").collect()) == [(0, "y", 1), (1, "x", 1), (1, "x", 1)]


def test_badly_closed_pages_take_time_in_proportion():
    start = time.perf_counter()
    for stray in ("</i>", "</b>", "</span>t<div></div>"):
        assert blocks_of("<b><div>" + "<span>" * 100_000 + "x" + stray * 100_000)[0][2].startswith("x")
    assert blocks_of("<div>" * 100_000 + "x" + "</section>" * 100_000)[0][2] == "x"
    assert time.perf_counter() - start < 30
