"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from chalkline.llm.html_text import extract_main_text, main_text, page_texts
from tests.llm.made_up import make_documents

FIRST_PARAGRAPH = (
    "The first paragraph tells at some length what happened, and to whom it happened. "
    * 3
)
SECOND_PARAGRAPH = (
    "The second paragraph goes on to say why, which takes quite a few more words. " * 3
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_HTML = f"<h1>Title</h1>{BODY}"
EXPECTED_TEXT = f"Title {FIRST_PARAGRAPH}Short. {SECOND_PARAGRAPH}End."
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))

LAYOUTS = {
    "semantic elements": f"""<head><title>Tab</title><style>p {{}}</style></head>
        <header>Site</header><nav>{LINKS}</nav><p>{SECOND_PARAGRAPH}</p><article>{ARTICLE_HTML}</article>
        <aside>{FIRST_PARAGRAPH}</aside><footer>Small print</footer>""",
    "class names": f"""<body class="sidebar-left"><div id="header">Site</div>
        <div class="cookie-notice">{FIRST_PARAGRAPH}</div><div class="post has-comments">{ARTICLE_HTML}</div>
        <div id="comments"><div><p>{FIRST_PARAGRAPH * 4}</p></div></div><form><label>Name</label></form>""",
    "no hints at all": f"""<div><ul>{LINKS}</ul></div><div><div>We keep small files.</div></div>
        <div><div>{ARTICLE_HTML}</div></div><div><ul>{LINKS}</ul></div><div>All rights kept.</div>""",
    "plain neighbours": f"<div>Buy while stocks last.</div><div>{ARTICLE_HTML}</div><div>By us.</div>",
    "furniture inside the article": f"""<main><article><header><h1>Title</h1></header><p>{FIRST_PARAGRAPH}
        <div class="ad">Buy now</div><p>Short.<script>write("<p>no</p>")</script><!-- <p>no -->
        <p hidden>no</p><p>{SECOND_PARAGRAPH}<p>End.<ul>{LINKS}</ul>
        <section class="comments"><article>{FIRST_PARAGRAPH}</article></section>""",
    "comments as articles": f"""<main><article>{ARTICLE_HTML}<article>{FIRST_PARAGRAPH}</article></article>
        <section><article>{FIRST_PARAGRAPH * 4}</article><p>{SECOND_PARAGRAPH}</p></section></main>""",
    "a form around everything": f"""<form><label>Find</label>
        <article class="tag-social">{ARTICLE_HTML}</article><button>Send</button></form>""",
    "a wrapper named after the sidebar": f"""<div class="sidebar-right"><p>{FIRST_PARAGRAPH}</p>
        <main><div><p>Closed on Monday.</p></div><div>{ARTICLE_HTML}</div></main></div>""",
    "a table as layout": f"""<table><tr><td><ul>{LINKS}</ul></td><td>{ARTICLE_HTML}</td></tr>
        <tr><td><ul>{LINKS}</ul></td><td>Small print</td></tr></table>""",
    "a picture before the end": ARTICLE_HTML.replace(
        "<p>End", "<div><img src=a></div><p>End"
    ),
    "a div for each paragraph": re.sub(
        "<(/?)(p|h1)>", r"<\1div>", f"<div>{ARTICLE_HTML}</div>"
    ),
    "long comments without hints": f"""<div>{ARTICLE_HTML}</div><div><div><b>Kim</b><p>{FIRST_PARAGRAPH * 4}</p>
        </div><div><b>Lou</b><p>{SECOND_PARAGRAPH * 2}</p></div></div>""",
    "a long notice and sidebar without hints": f"""<div><p>{SECOND_PARAGRAPH * 2}</p></div><div>{ARTICLE_HTML}</div>
        <div><p>{FIRST_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div>""",
    "a title apart from the body": f"""<div class="a"><h1>Title</h1></div>
        <div class="b">{BODY}</div><div class="c"><div><p>{FIRST_PARAGRAPH}</p></div></div>""",
    "a lead beside the title": f"""<div class="a"><h1>Title</h1><p>{FIRST_PARAGRAPH}</p></div>
        <div class="a"><p>Short.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p></div>""",
    "the site's name as a heading": f"""<div><h1>Site</h1></div><div><ul>{LINKS}</ul></div>
        <div><h2>Title</h2>{BODY}</div>""",
    "a story in sections": f"""<section><h1>Title</h1><p>{FIRST_PARAGRAPH}</p></section>
        <section><p>Short.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p></section><div><p>{SECOND_PARAGRAPH}</p></div>""",
    "a story that goes on in an inner part": f"""<div><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p>
        <div><div><p>{SECOND_PARAGRAPH}</p><p>End.</p></div></div></div><div><p>{SECOND_PARAGRAPH}</p></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;lt;</p>", "a&b <i> é😀 &lt;"),
        (
            "<p> un<b>bro</b>ken\n\t <a href=x>link</a> </p>next<br>line",
            "unbroken link next line",
        ),
        ("1 < 2 and 3 > 2</i></div>", "1 < 2 and 3 > 2"),
        ("<![odd[ x ]]><p title='a>b'>text", "text"),
        (f"<ul>{LINKS}</ul>", ""),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>text" + "<!-- <p>never closed" * 50_000, "text"),
        ("<p>" + "a<b" * 50_000, "a<b" * 50_000),
        ('<p class="ad">Buy<h2 id="search">Search</h2><p>text', "Search text"),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "<p>x"), (3, "<p>x"), (4, "<p>word</p>" * 100_000)]
    actual = (
        make_documents(spark, rows)
        .orderBy("doc_id")
        .select(main_text("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        "",
        "",
        "x",
        "x",
        " ".join(["word"] * 100_000),
    ]
    assert make_documents(spark, []).select(main_text("text")).collect() == []


def test_extracts_articles_from_sample_pages(spark, data_root):
    actual = {
        row.page_id: row[1:]
        for row in page_texts(spark, f"{data_root}/sf0.01").collect()
    }
    for page in pq.read_table(f"{data_root}/sf0.01/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual.pop(page["page_id"]) == (page["url"], text, len(text))
    assert not actual
