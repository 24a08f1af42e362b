"""HTML extraction tests. All pages, including their notices and reader comments, are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tests.support import rows_of
from tillwise.llm.html_extraction import extract_main_text, with_main_text
from tillwise.llm.jobs import page_main_text
from tillwise.session import create_local_dataframe

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields were under water, as in 1926."
SECOND_PARAGRAPH = "Farmers moved their herds uphill. Nobody was hurt, but two roads remain closed for now."
ARTICLE_BLOCKS = [
    "Flood",
    FIRST_PARAGRAPH,
    "What next",
    SECOND_PARAGRAPH,
    "No.",
    FIRST_PARAGRAPH,
]
STORY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{SECOND_PARAGRAPH}</p><p>No.</p><p>{FIRST_PARAGRAPH}</p>"
BODY = f"<h1>Flood</h1>{STORY_HTML}"
MENU = "<ul>" + "<li><a href='/x'>Section name</a></li>" * 30 + "</ul>"
COOKIE_NOTICE = "<p>We use cookies, and by reading on you agree to that.</p>"
COMMENTS = (
    "<div class='comment'><p>I have lived here for years, and saw it coming.</p></div>"
    * 30
)
COMMENT_PARAGRAPH = "<p>I have lived here for years, and saw it coming.</p>"
COMMENT_WITH_AUTHOR = f"<p>A. Reader</p>{COMMENT_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"""<header><h1>The Paper</h1>{COOKIE_NOTICE}</header><nav>{MENU}</nav><main><article>
        <header><h1>Flood</h1><p>By A. Writer</p></header>{STORY_HTML}<footer>{COOKIE_NOTICE}</footer></article>
        <section id=comments>{COMMENTS}</section></main><aside>{COOKIE_NOTICE * 20}</aside>""",
    "named boxes": f"""<div class="page has-sidebar"><div id=topNav>{MENU}</div>
        <div class="cookie-notice">{COOKIE_NOTICE}</div><div class=story>{BODY}
        <div class="ad-slot">{COOKIE_NOTICE}</div></div>{COMMENTS}<div id=footer>{COOKIE_NOTICE}</div></div>""",
    "meaningless names": f"""<div class=aa>{MENU}</div><div class=bb>{COOKIE_NOTICE}</div>
        <div class=cc>{BODY}</div><div class=dd>{COOKIE_NOTICE}{MENU}</div>""",
    "no names": f"<div>{MENU}</div><div>{BODY}</div><div>{COOKIE_NOTICE}</div><div>© The Paper</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{COOKIE_NOTICE}</table>",
    "headline apart": f"<div><div class=t><h1>Flood</h1></div><div class=b>{STORY_HTML}</div></div>",
    "page in a form": f"<form><div>{MENU[:200]}</div><div>{BODY}</div><button>Go</button></form>",
    "menu never closed": f"<nav>{MENU}<main>{BODY}",
    "misnested": f"<a name=top><b><div><a href=/><h1>Flood</a></h1></b>{STORY_HTML}</div><div>{COOKIE_NOTICE}",
    "bare": BODY.replace("</p>", ""),
    "titled comments": f"<div>{BODY}</div><div><h3>30 Comments</h3>{COMMENT_PARAGRAPH * 30}</div>",
    "titled in the article": f"<article>{BODY}<section><h2>Kommentare (9)</h2>{COMMENT_PARAGRAPH * 9}",
    "unnamed comments": f"<div class=aa>{BODY}</div><div class=bb>"
    + f"<div>{COMMENT_WITH_AUTHOR}</div>" * 30,
    "listed comments": f"<div>{BODY}</div><div><ol>"
    + f"<li>{COMMENT_WITH_AUTHOR}</li>" * 30,
    "comments as articles": f"<article>{BODY}</article><div>"
    + f"<article>{COMMENT_WITH_AUTHOR}</article>" * 30,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        (f"<div><p>{FIRST_PARAGRAPH}</div>", [FIRST_PARAGRAPH]),
        (
            f"<div><h2>Next</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
            ["Next", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}",
            [FIRST_PARAGRAPH, "Comments", SECOND_PARAGRAPH],
        ),
    ],
    ids=["wrapped paragraphs", "sections", "heading in the middle"],
)
def test_repeated_article_sections_are_not_classified_as_comments(part, blocks):
    page = f"<div><div class=t><h1>Flood</h1></div><div class=b>{part * 8}</div></div><div>{COOKIE_NOTICE}"
    assert extract_main_text(page).split("\n") == ["Flood", *blocks * 8]


def test_ratio_scoring_prefers_prose_over_many_short_fragments():
    fragments = "<p>tag word</p>" * 40
    page = f"<div class=aa>{fragments}</div><div class=bb><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div>"
    assert (
        extract_main_text(page)
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\n{FIRST_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t b&nbsp;c &amp;amp; &lt;p&gt; &#233;&#x21; 1<2 </p>",
            "a b c &amp; <p> é! 1<2",
        ),
        (
            "<P>un<B>bro</B>ken <a href=/x/>link</a> in a sentence",
            "unbroken link in a sentence",
        ),
        (
            "<p title='a>b'>one<br>two<!-- <p>no --><script>'</p>x'</SCRIPT>!",
            "one\ntwo!",
        ),
        ("<p>seen<span hidden>no</span><i style='display: none'>no</i></p>", "seen"),
        (
            "<article><p>x</p><ul><li>a<li>b</ul><table><tr><td>1<td>2</table>",
            "x\na\nb\n1\n2",
        ),
        (
            "<div class=aa><p>Tie.</p></div><div class=bb><p>Tie.</p></div>",
            "Tie.\nTie.",
        ),
        ("</div></p>plain text<p class='cut", "plain text"),
        ("<title>T</title><style>p{}</style><nav>Home</nav><footer>Bye.</footer>", ""),
        (MENU, ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


@given(
    st.lists(
        st.sampled_from(re.split("(?=[<>= ])", LAYOUTS["semantic"] + "<!-- <svg> &#"))
    )
)
def test_shuffled_markup_yields_whitespace_normalised_blocks(fragments):
    blocks = extract_main_text("".join(fragments)).split("\n")
    assert blocks == [" ".join(block.split()) for block in blocks]


def test_job_extracts_text_from_every_corpus_page(spark, medium_dir):
    expected = []
    for page_id, url, source in rows_of(pq.read_table(f"{medium_dir}/pages.parquet")):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    result = page_main_text(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert rows_of(result) == expected


def test_handles_edge_case_rows(spark, tiny_batches):
    long_html = f"<p>{FIRST_PARAGRAPH}" * 20_000
    nested_html = "<div><b>" * 20_000 + "Deep."
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, long_html),
        (4, nested_html),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, html string"), "text"
    )
    extracted_df = with_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    expected_texts = ["", "", "a", "a", "\n".join([FIRST_PARAGRAPH] * 20_000), "Deep."]
    assert [row.text for row in extracted_df.collect()] == expected_texts
    assert with_main_text(pages_df.limit(0)).collect() == []
