"""Tests for main-text extraction from semantic, non-semantic and malformed HTML (all synthetic)."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lakeferry.llm import queries
from lakeferry.llm.pages.extraction import (
    TokenScores,
    max_sum_subarray,
    extract_main_text,
    fit_scores,
)
from lakeferry.llm.pages.markup import read_page
from tests.llm.corpus import generate_text, read_stored_rows
from tests.support import bag, make_dataframe, collect_tuples

NAV_MENU_HTML = "<ul>" + "<li><a href='/a?b>c'>Some page</a>" * 6 + "</ul>"
FIRST, SECOND, ASIDE = (generate_text(seed, 35) for seed in range(3))


@pytest.fixture(scope="module", params=["prior", "learned"])
def scores(request, spark, sample_folder):
    pages_df = queries.read_table(spark, sample_folder, "pages")
    return fit_scores(pages_df) if request.param == "learned" else TokenScores()


def extract_page_texts(spark, pages, scores=TokenScores()):
    pages_df = make_dataframe(spark, enumerate(pages), "page_id long, html string")
    result = extract_main_text(
        pages_df.withColumn("text", lit("clash")), scores, keep=["page_id"]
    )
    return [text for _, text in sorted(collect_tuples(result, "page_id", "text"))]


def test_main_text_extracts_article_from_every_sample_page(spark, sample_folder):
    expected = []
    for page_id, url, page in read_stored_rows(
        sample_folder, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1|b|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert bag(queries.main_text(spark, sample_folder)) == bag(expected)


def test_removes_boilerplate_in_any_position(spark, scores):
    article = f"<h1>Title</h1><p>{FIRST}<div class='ad-slot'>{ASIDE}</div><p>{SECOND}</p><p>End."
    comments = f"<section id=comments><article><p>{ASIDE * 5}</article></section>"
    pages = [
        f"<header><h1>Site</h1>{NAV_MENU_HTML}</header><article>{article}</article>{comments}",
        f"<div class=cookieBanner>{ASIDE}</div><div><div>{article}</div></div><footer>{ASIDE}",
        f"<form><div class='page has-sidebar'><main>{article}</main><aside>{ASIDE}</aside></form>",
        f"<table><tr><td>{NAV_MENU_HTML}<td>{article}<td>{NAV_MENU_HTML}</table><div><div>Imprint</div></div>",
        f"<nav>{NAV_MENU_HTML}<main>{article}<form>Mail <input></form><p hidden>{ASIDE}</main>",
        f"<article><header>{article.replace('</h1>', '</h1></header>')}</article><div>{ASIDE}",
    ]
    assert set(extract_page_texts(spark, pages, scores)) == {
        f"Title\n\n{FIRST}\n\n{SECOND}\n\nEnd."
    }


def test_extracts_article_without_semantic_markup(spark, scores):
    title = "A title of some length"
    comments = f"<div class=k><b>Kim</b><p>{ASIDE}</p></div>" * 4
    pages = [
        f"<div>{ASIDE}</div><div><h1>{title}</h1><p>{FIRST}<p>{SECOND}</div><div>{comments}</div>",
        f"{NAV_MENU_HTML}<div><h1>{title}</h1><div><p>{FIRST}<p>{SECOND}</div>{comments}</div>",
        f"<table><td>{NAV_MENU_HTML}<td><h1>{title}</h1>{FIRST}<br>\n<br>{SECOND}<td>{comments}</table>",
    ]
    assert set(extract_page_texts(spark, pages, scores)) == {
        f"{title}\n\n{FIRST}\n\n{SECOND}"
    }


def test_decodes_html_entities_and_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "plain\n text": "plain text",
        "<p>a &lt;b&gt; &amp;amp; &#x1F600;<br>c<i>d</i> 1 < 2": "a <b> &amp; 😀 cd 1 < 2",
        "<SCRIPT>w('</p>x')</Script><!-- <p>y --><style>p{}</style><p>z<!-- open": "z",
        "<nav>only a menu</nav>": "",
        f"<p>&#{'1' * 5_000};": "�",
        "<div><b>" * 20_000 + "deep": "deep",
        "<p>many words" * 20_000: "\n\n".join(["many words"] * 20_000),
    }
    assert extract_page_texts(spark, cases) == list(cases.values())
    empty_df = make_dataframe(spark, [], "html string")
    assert extract_page_texts(spark, [], fit_scores(empty_df)) == []


def test_supervised_fit_learns_layout_misclassified_by_prior(spark):
    def make_labelled_page(seed):
        blocks = [generate_text(seed, 30), "Yes.", "No."]
        body = "".join(f"<div>{block}</div>" for block in blocks)
        return (
            f"{NAV_MENU_HTML}{body}<table><td><a href=/>{generate_text(seed + 99, 9)}</a>",
            "\n\n".join(blocks),
        )

    train_df = make_dataframe(
        spark,
        [*map(make_labelled_page, range(60)), (None, None)],
        "html string, article string",
    )
    pages, articles = zip(*map(make_labelled_page, range(60, 65)))
    assert extract_page_texts(spark, pages) != list(articles)
    assert extract_page_texts(
        spark, pages, fit_scores(train_df, label_column="article")
    ) == list(articles)


@given(st.lists(st.integers(-9, 9)))
def test_max_sum_subarray_matches_brute_force(scores):
    start, end, total = max_sum_subarray(scores)
    sums = (sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1))
    assert total == sum(scores[start:end]) == pytest.approx(max(sums))


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &pa", "li", "<p>", "</p>", "<a>", "<li>", "<!--"])
    )
)
def test_read_page_handles_arbitrary_markup(fragments):
    assert all(token.n_words >= 0 for token in read_page("".join(fragments)))
