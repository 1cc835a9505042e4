"""Main text of made-up web pages: templates of a site, furniture told by markup, and broken markup."""

from __future__ import annotations

import html
import random

import pytest

from marketforge.llm import articles
from marketforge.llm.html import read_page

SCHEMA = "text string, html string, url string, page_id int"


def text_of(page: str | None) -> str:
    """Main text by markup alone."""
    read = read_page(page)
    return articles.main_text(read, [0] * len(read.elements), set())[0]


def sentence(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("abcdefghé&<", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 30)))


@pytest.mark.parametrize("max_sent", [articles.MAX_SENT, 0])
def test_what_a_site_repeats_is_cut(spark, max_sent):
    """Nothing in the markup tells the article from the rest, only that the rest recurs."""
    rng = random.Random(1)
    rows, expected = [], {}
    shared = "This sentence stands in many articles."
    for page_id in range(60):
        host = f"site{page_id % 3}.example"
        menu = "".join(f"<li>{host} {k}" for k in range(4))
        paragraphs = [sentence(rng) for _ in range(rng.randint(1, 5))]
        body = "".join(f"<p>{html.escape(p)}" for p in paragraphs)
        note = f"<div>{host} shows you this on every page</div>"
        if page_id % 2:  # an article element keeps its own sentences, also those that recur, but not the note
            page = f"<title>{page_id}</title><div><ul>{menu}</ul></div><article>{body}{note}<p>{shared}</article><div>{note}</div>"
            paragraphs.append(shared)
        else:
            page = f"<title>{page_id}</title><ul>{menu}</ul><div><span>{body}</span></div>{note}"
        rows.append(("clash", page, f"https://user@{host.upper()}:80/{page_id}?a=b://c", page_id))
        expected[page_id] = " ".join(" ".join(paragraphs).split())
    copied = "<title>copied</title><div><h1>One</h1><section><p>and the same article</p></section></div>"
    rows += [("clash", copied, "http://site0.example/copy", 100)] * 9
    expected[100] = "One and the same article"
    rows += [("clash", "<p>no host", None, 200 + k) for k in range(9)] + [("clash", None, "http://site0.example", 300), ("clash", "", "x", 301)]
    expected |= {200 + k: "no host" for k in range(9)} | {300: "", 301: ""}
    found = articles.extract_articles(spark.createDataFrame(rows, SCHEMA).repartition(4), max_sent=max_sent).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.text, row.n_chars) == (expected[row.page_id], len(expected[row.page_id]))
    assert all(row.n_templates >= 2 for row in found if row.page_id < 60)
    assert articles.extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("page, expected", [
    ("<nav>Menu</nav><header>Site</header><main><h1>T</h1><article>a<aside>x</aside><p>b</article></main><footer>c</footer>", "T a b"),
    ("<p>one<p><b>two<br>three</p></b>four<script>var t = '</p>x'</script>five", "one two three fourfive"),
    ("<article><p>a &amp; b&nbsp;&lt;i&gt; &eacute;&#x4e2d; &amp</p></article>", "a & b <i> é中 &"),
    ("<body class='sidebar-right'><form><div id=siteHeader>x</div><article class='post tag-ads'>text</article></form>", "text"),
    ("<article>text<section id='comments'><article><p>said a reader</article></section><div class=comment>so did I</div></article>", "text"),
    ("<article><header class=entry-header><h1 id=related>Title</h1></header>text<div class='share-box'>Share</div></article>", "Title text"),
    ("<div class='cookie_notice'>We use cookies</div><div class=adverb>word</div><span class=ad>buy<span>!</span> now</span> end", "word end"),
    ("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul><li>f</ul>", "a b c d e f"),
    ("  plain \n text  < 5 ", "plain text < 5"), ("<div", ""), ("<article></article><p>outside", ""), ("<!-- x -->a<!-- y", "a"), (None, ""),
])
def test_markup(page, expected):
    assert text_of(page) == expected


def test_long_and_deep_pages():
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    assert text_of(deep) == "deep"
    assert text_of("<p>word" * 100_000) == " ".join(["word"] * 100_000)
    assert len(text_of("<b>" + "x " * 2_000_000)) == 3_999_999


@pytest.mark.parametrize("url, host", [("HTTP://a.B/c", "a.b"), ("https://u:p@h:8/x@y", "h"), ("h.example/x", ""), (None, ""), ("http://", "")])
def test_hosts(url, host):
    assert articles.host_of(url) == host
