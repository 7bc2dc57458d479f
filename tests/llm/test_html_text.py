"""Tests for HTML main text extraction. All pages, including malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings, strategies

from gridtide.llm.html_text import extract_main_text, with_main_text
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)

PARAGRAPHS = [
    " ".join(prose(seed, word_count).split())
    for seed, word_count in enumerate((80, 3, 120, 60))
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(12)) + "</ul>"
)
COMMENTS = "".join(f"<div><p>{prose(seed, 200)}</p></div>" for seed in range(9))


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS}</div><div><div><h1>Title</h1>{BODY}</div><div>{LINKS}<p>Buy more</p></div></div><div>© Us</div>",
        f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}{LINKS}<td>We use cookies to count you.</table>",
        f"<div>{LINKS}</div><div><div class=post-header><h1>Title</h1></div>"
        f"<div>{'<br><br>'.join(PARAGRAPHS)}</div></div><div>Imprint</div>",
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><div>{BODY}</div>"
        f"<div class='top-ad'>Sale</div><form>Sign up</form></article><section id=readerComments>{COMMENTS}</section>",
        f"<form><div class='page with-sidebar'><aside>{prose(1)}</aside><div><h1>Title</h1>{BODY}</div></div></form>",
    ],
    ids=["unnamed-divs", "table", "bare-text", "long-comments", "wrapped"],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_extracts_full_article_split_across_two_dense_blocks():
    page = f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}<p>Read on</p></div><div>{BODY}</div>"
    assert extract_main_text(page).split("\n") == PARAGRAPHS * 2


@pytest.mark.parametrize("sizes", [(10, 3), (3, 10), (2, 20, 5)])
def test_keeps_all_unequal_sections_without_article_element(sizes):
    paragraph = PARAGRAPHS[0]
    sections = "".join(
        f"<section>{f'<p>{paragraph}</p>' * size}</section>" for size in sizes
    )
    page = f"<nav>{LINKS}</nav><main><h1>Title</h1>{sections}</main><div>Imprint</div>"
    assert extract_main_text(page).split("\n") == ["Title", *[paragraph] * sum(sizes)]


def test_keeps_short_block_but_drops_cookie_notice():
    recipe = [
        "We use cookies for the base of this cake.",
        "Crush them and press them into the tin.",
    ]
    page = (
        f"<div>{LINKS}</div><div>{BODY * 3}</div><div><p>{recipe[0]}<p>{recipe[1]}</div><div>{LINKS * 8}</div>"
        "<div><p>This site uses cookies to count its visitors and to remember them.</p></div>"
    )
    assert extract_main_text(page).split("\n") == PARAGRAPHS * 3 + recipe


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>a &amp;lt; b&#x21; &copy;\n\t in<B>li</b>ne 1 < 2",
            "a &lt; b! © inline 1 < 2",
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c</p> --><p>kept',
            "kept",
        ),
        ('<p title="a > b">one<p><b>two<br><p>three</i></div>', "one\ntwo\nthree"),
        (
            '<p>seen</p><p hidden>not</p><span style="display: none">not</span><script src="x"/><p>also',
            "seen\nalso",
        ),
        (
            '<p>see <a href="/">this</a></p><p><a href="/">only a link</a></p>',
            "see this\nonly a link",
        ),
        ('<p>cut<a href="x', "cut"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("no markup", "no markup"),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_main_text(page) == text


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.sampled_from(
            '< > </ p div a nav li td " = x &# <!-- <![ <p> <td> </div>'.split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalised_text(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_handles_null_long_deeply_nested_and_duplicate_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<div>" * 30_000 + "deep", "deep"),
        ("<p>line" * 30_000, "\n".join(["line"] * 30_000)),
        ("<p>start" + "<a " * 100_000, "start"),
        ("<p>&#" + "1" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        *[("<p>twice", "twice")] * 2,
    ]
    pages_df = with_conflicting_columns(
        documents(spark, [html for html, _ in cases]).withColumnRenamed("text", "html"),
        "text",
    )
    assert collect_by_doc_id(with_main_text(pages_df), "text") == [
        text for _, text in cases
    ]
    assert with_main_text(pages_df.limit(0)).collect() == []
