import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.html_text import extract_main_text, main_text
from tests.llm.corpora import with_clashing_columns
from tests.support import get_physical_plan, rows_of, table

# All pages in this module are synthetic.
FIRST_PARAGRAPH = (
    "The first paragraph is long enough, with a comma or two, to count as prose."
)
SECOND_PARAGRAPH = "The second one goes on, at some length, about the same subject."
COMMENT_TEXT = (
    "I disagree, strongly, and at great length, with all of this, really. " * 8
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another page about something, number {n}</a>' for n in range(9)
)


@pytest.mark.parametrize(
    "body",
    [
        f"<nav><ul>{LINKS_HTML}</ul></nav><div class='ad'>{COMMENT_TEXT}</div><article>{ARTICLE_HTML}</article><footer>{FIRST_PARAGRAPH}</footer>",
        f"<header><h1>Site</h1><p>{COMMENT_TEXT}</p></header><main>{ARTICLE_HTML}</main><aside><p>{COMMENT_TEXT}</p></aside>",
        f"<div class='page sidebar-left'><div class='sidebar'>{COMMENT_TEXT}</div><article>{ARTICLE_HTML}</article></div>",
        f"<article>{ARTICLE_HTML}<article><p>{COMMENT_TEXT}</p></article></article><article><p>Next: more, soon</p></article>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>",
        f"<div class='has-sidebar'><div id='post'>{ARTICLE_HTML}</div><div id='userComments'><p>{COMMENT_TEXT}</p></div></div>",
        f"<div class='cookie-notice'><p>{COMMENT_TEXT}</p></div><div>{ARTICLE_HTML}<form><p>Join, now</p><input></form></div>",
        f"<article><header><h1>Title</h1></header><div class='body'><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></article>",
        f"<div><h1>Title</h1><div><p>{FIRST_PARAGRAPH}</p></div><div class='promo'>Buy</div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>Title<br><br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f"<form><div>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul><p hidden>no</p><p style='display: none'>no</p></div></form>",
        f"<script>var x = '<p>{COMMENT_TEXT}</p>';</script><style>p {{ color: red }}</style><!-- <p>no</p> -->{ARTICLE_HTML}",
    ],
)
def test_extracts_article_across_layouts(body):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{body}</body></html>"
    assert main_text(page) == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a \n\t b&nbsp;&amp;lt;&#x41;<b>c<br><p>un<i>broken</i> <a href=x>link</a></b> on<ul><li>1<li>2"
    assert main_text(page) == "a b &lt;Ac\nunbroken link on\n1\n2"


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000) == "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <a> <li> <div </div> <![x <!-- & &#9999999; <form> <td> x ,".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip() for line in main_text("".join(fragments)).split("\n")
    )


def test_returns_one_row_per_page(spark):
    rows = [
        (1, "<p>é🙂</p>", "old"),
        (1, "<p>é🙂</p>", "old"),
        (None, None, None),
        (2, "", None),
        (3, "<nav>x", None),
    ]
    pages_df = with_clashing_columns(
        table(spark, "page_id bigint, html string, text string", rows)
    )
    result_df = extract_main_text(pages_df)
    assert rows_of(result_df, "page_id", "text", "n_chars") == [
        (None, "", 0),
        (1, "é🙂", 2),
        (1, "é🙂", 2),
        (2, "", 0),
        (3, "", 0),
    ]
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert extract_main_text(pages_df.limit(0)).isEmpty()
