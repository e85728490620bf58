"""Test main text extraction on synthetic pages, including intentionally malformed HTML."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import prose
from tests.support import make_dataframe, collect_tuples
from tillbook.llm.html_blocks import Page
from tillbook.llm.site_templates import extract_main_text, extract_page_text
from tillbook.operators import joins

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
RNG = random.Random(1)
BLURB = prose(RNG, 300)
SIGN_UP = prose(RNG, 8)
MOTTO = prose(RNG, 8)


def make_unmarked_page(page_id, *paragraphs):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<body><div class=c{page_id}><p>{BLURB}</p></div>"
        f"<div>{article}<div id=x{page_id}>{SIGN_UP}</div><p>Thanks for reading.</p></div></body>"
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_removes_recurring_template_blocks_per_host(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    articles = [
        [prose(RNG, 40), *[MOTTO] * (page_id % 3 == 0)] for page_id in range(20)
    ]
    rows = [
        (n, f"http://a.example/{n}", make_unmarked_page(n, *paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    expected = {
        page_id: " ".join(paragraphs) for page_id, paragraphs in enumerate(articles)
    }
    # On other hosts the same text counts as content, no matter how often the page is duplicated.
    rows += [
        (n, "http://b.example/", f"<div><p>{BLURB}</p></div>") for n in range(20, 30)
    ]
    rows += [(30, None, f"<p>{BLURB}"), (None, "http://a.example/", None), rows[0]]
    expected |= {**dict.fromkeys(range(20, 31), BLURB), None: ""}

    pages_df = make_dataframe(spark, PAGE_SCHEMA, rows).withColumns(
        dict.fromkeys(("host", "text"), F.lit("extra"))
    )
    actual = collect_tuples(extract_main_text(pages_df), "page_id", "text", "n_chars")

    assert len(actual) == len(rows)
    assert set(actual) == {
        (page_id, text, len(text)) for page_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("bare\n words < 3", "bare words < 3"),
        (
            "<p>un<b>break</b>able<br>x &amp;amp; &#x1F600;&copy<p>on",
            "unbreakable x &amp; 😀© on",
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT><style>p{}</style><!-- <p>x --><p>a',
            "a",
        ),
        (
            '<p title="1 > 0">a</p><p hidden>b</p><p style="display: none">c</p><p>d<a href="',
            "a d",
        ),
        (
            "<nav>menu</nav><header>site</header><p>a</p><form>f</form><footer>end</footer>",
            "a",
        ),
        (
            "<article><header><h1>a</h1></header><p>b</p><aside>c</aside></article><p>d</p>",
            "a b",
        ),
        (
            '<main><p>a</p><div id="userComments"><article>a long remark</article></div></main>',
            "a",
        ),
        (
            '<div class="has-sidebar"><h1>a</h1><p>the text</p><p class=ad>b</p></div>',
            "a the text",
        ),
        (
            "<ul><li><a>x</a><li><a>y</a></ul><div><p>see <a>z</a><ul><li>a<li>b</ul>",
            "see z a b",
        ),
        (
            "<div><h1>a</h1><div><p>a long section of it</p></div></div>",
            "a a long section of it",
        ),
        ("<table><tr><td>nav<td>the text of the page</table>", "the text of the page"),
    ],
)
def test_strips_markup_and_tagged_boilerplate(html, text):
    assert extract_page_text(Page(html))[0] == text


def test_extracts_all_text_from_long_deeply_nested_pages():
    html = "<article>" + "<div><b>word " * 50_000 + "</i>" * 50_000
    assert extract_page_text(Page(html))[0] == " ".join(["word"] * 50_000)


TAGS = [
    "p",
    "div",
    "b",
    "a",
    "li",
    "td",
    "article",
    "main",
    "nav",
    "h1",
    "script",
    "br",
    "body",
]
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "x",
    " ",
    "<",
    '="',
    "<!--",
]


@given(
    st.lists(st.sampled_from([*FRAGMENTS, "&#0;", "&#xD800;", "&#1;"]), max_size=30),
    st.data(),
)
@settings(deadline=None, max_examples=500)
def test_extraction_handles_arbitrary_markup(fragments, data):
    page = Page("".join(fragments))
    template_digests = {
        element.digest for element in page.elements[1:] if data.draw(st.booleans())
    }
    text, _ = extract_page_text(page, template_digests, template_digests)
    assert text == " ".join(text.split())
