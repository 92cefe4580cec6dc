import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventclass.llm.html.extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
)
from eventclass.llm.html.min_cut import find_min_cut_labels
from eventclass.operators.relational import create_local_df
from eventclass.sources.tables import read_with_inferred_schema
from tests.llm.support import with_conflicting_columns

# All pages are synthetic.
STORY = "The river rose through the night, and by morning the lower streets of the town had been closed to traffic."
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/sport'>Sport</a></ul>"
BODY = f"<h1>Flood</h1><p>{STORY}<p>Why?</p><p>{STORY}</p>"
TEXT = f"Flood\n\n{STORY}\n\nWhy?\n\n{STORY}"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>{STORY}</footer>",
    f"<div id=cookieNotice><p>{STORY}</div><main>{BODY}<form><p>{STORY}</p></form></main><p>{STORY}",
    f"<article>{BODY}<section class='comments'><article><p>{STORY}</article></section></article>",
    f"<aside><article><p>{STORY}</article></aside><article>{BODY}<div class='ad'>{STORY}</div>{MENU}</article>",
    f"<body class=sidebar><form><div>{MENU}</div><div>{BODY}</div><div>{MENU}</div></form>",
    f"<div class='content-sidebar-wrap'><div role=main>{BODY}<p hidden>{STORY}</div></div>",
    f"<table><tr><td>{MENU}<td>{BODY}<tr><td><a href=/>Imprint</a></table>",
    f"<TITLE>a</TITLE><script>'</p><article>x'</script><!-- <p>{STORY} --><ARTICLE title='>'>{BODY}<style>p",
]


@pytest.fixture(scope="module", params=["untrained", "trained"])
def classifier(request, spark, sample_dir):
    pages = read_with_inferred_schema(spark, sample_dir, "pages")
    return (
        fit_block_classifier(pages) if request.param == "trained" else BlockClassifier()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3)),
)
def test_min_cut_finds_minimum_cost_labels(scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(scores, labels, strict=True)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        )

    assert tuple(find_min_cut_labels(scores, edges)) == min(
        itertools.product([False, True], repeat=7), key=compute_cost
    )


@pytest.mark.parametrize("page", LAYOUTS)
def test_extracts_article_from_each_layout(classifier, page):
    assert classifier.main_text(page) == TEXT


def test_decodes_entities_once_and_collapses_whitespace(classifier):
    page = "<article><header><h1><a href=/>A &amp;amp; B</a></h1></header>"
    page += "<p> x<b>y</b>\n\t&lt;p&gt;<br>&#x1F600; 1 < 2 "
    assert classifier.main_text(page) == "A &amp; B\n\nxy <p> 😀 1 < 2"
    assert (
        classifier.main_text(
            f"<div class=ad>{STORY}</div><article>a</article><footer>{STORY}"
        )
        == "a"
    )


def test_removes_inline_ads_and_preserves_highlighted_code(classifier):
    page = "<article><p>Run <span class=ad>Buy now</span>this:<pre>x = 1 <span class=comment># one</span></pre>"
    assert classifier.main_text(page) == "Run this:\n\nx = 1 # one"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <!-- " = & <p> </p> <li> <td> <tr> <a> <svg> </b> <main> <h1> x'.split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    BlockClassifier().main_text("".join(fragments))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_page, nested_page = (
        "<article>" + f"<p>{STORY}" * 20_000,
        "<div>" * 50_000 + f"{STORY} &#{'9' * 5000};",
    )
    rows = [
        (1, None),
        (2, ""),
        (3, MENU),
        (None, LAYOUTS[0]),
        (None, LAYOUTS[0]),
        (4, long_page),
        (5, nested_page),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, html string"),
        "text",
        "n_chars",
        "draw",
        "row",
    )
    actual = (
        extract_main_text(pages, fit_block_classifier(pages))
        .orderBy("page_id")
        .select("text", "n_chars")
        .collect()
    )
    expected = [TEXT, TEXT, "", "", "", "\n\n".join([STORY] * 20_000), f"{STORY} �"]
    assert actual == [(text, len(text)) for text in expected]


def test_empty_input(spark):
    pages = create_local_df(spark, [], "html string")
    assert extract_main_text(pages, fit_block_classifier(pages)).collect() == []
