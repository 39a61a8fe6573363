"""All pages here, including their adverts and comments, are synthetic test data."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.extraction import (
    TAG,
    TokenWeights,
    best_region,
    extract_main_text,
    fit_token_weights,
    main_text,
)
from feedloom.llm.queries import page_main_texts
from feedloom.llm.tables import read_corpus_table
from tests.llm.support import assert_extra_columns_preserved, with_extra_columns
from tests.support import assert_rows_equal, create_df, stored_rows

FIRST_PARAGRAPH = "The river rose through the night and by morning the lower fields had become a shallow lake."
SECOND_PARAGRAPH = "Farmers moved their animals uphill while the council argued about who should mend the dyke."
COMMENT_TEXT = "What a fine story this was and how much I would like to say about it at length here."
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
)


@pytest.fixture(scope="module", params=["prior", "learnt"])
def weights(request, spark, corpus_dir) -> TokenWeights:
    if request.param == "prior":
        return TokenWeights()
    return fit_token_weights(read_corpus_table(spark, corpus_dir, "pages"))


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_finds_maximum_subarray(scores):
    start, stop = best_region(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:stop]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_best_region_returns_first_region_on_tie():
    assert best_region([2, -5, 1, 1]) == (0, 1)


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weights.score(feature) < 0) == (feature[1] == TAG)
        for feature in weights.counts
    )


@pytest.mark.parametrize(
    "body",
    [
        f"<header>{MENU_HTML}</header><main>{ARTICLE_HTML}</main><aside><p>{COMMENT_TEXT}</p></aside>",
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}</div><div>All rights</div>",
        f'<div class="has-sidebar"><div id="postBody">{ARTICLE_HTML}</div>'
        f'<div id="comments">{f"<article><p>{COMMENT_TEXT}</p></article>" * 9}</div></div>',
        f'<form><div class="cookie-notice">{COMMENT_TEXT}</div><article>{ARTICLE_HTML}</article></form>',
        f'<div class="c1">{COMMENT_TEXT}</div><div class="c2">{ARTICLE_HTML}</div>'
        f'<div class="c3">{f"<div><b>Pat</b><p>{COMMENT_TEXT}</p></div>" * 9}</div>',
        f"<div>{MENU_HTML}</div><div><section><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></section>"
        f"<section><p>{SECOND_PARAGRAPH}</p><p>End.</p></section></div><div><p>{COMMENT_TEXT[:30]}</p></div>",
        f'<div class="sidebar-left"><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></div>',
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a></table>",
        f"<main><article>{ARTICLE_HTML}</article><section><p>{COMMENT_TEXT}</p></section></main>",
        f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}"
        f"<div class='ad'><div>Buy</div>{MENU_HTML}</div>"
        f"<script>if (a<b) x('</p>')</script><p>{SECOND_PARAGRAPH}<form><label>Mail</label><input></form>"
        f"<p hidden>{COMMENT_TEXT}</p><p>End.</p><footer>{COMMENT_TEXT}</footer></article>",
    ],
)
def test_extracts_article_from_varied_layouts(weights, body):
    page = f"<!DOCTYPE html><html><head><title>{COMMENT_TEXT}</title><style>p{{}}</style><body>{body}"
    assert (
        main_text(page, weights)
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nEnd."
    )


@pytest.mark.parametrize(
    "body",
    [
        f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
        f"<article class='comments-open'>{ARTICLE_HTML}<p class='ad'>Buy</p></article><p>All rights</p>",
        f"<main><article class='post comments-open'>{ARTICLE_HTML}</article><p>{COMMENT_TEXT}</p></main>",
        f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article>"
        f"<div class='sidebar'><p>{COMMENT_TEXT * 9}</p></div></div><div>All rights</div>",
        f"<div class='content-sidebar-wrap'><div class='entry'>{ARTICLE_HTML}</div></div><p>All rights",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article>"
        f"<div id='comments'>{f'<article><p>{COMMENT_TEXT * 4}</p></article>' * 9}</div>",
    ],
)
def test_boilerplate_classes_on_article_or_ancestors_do_not_exclude_it(weights, body):
    assert (
        main_text(body, weights)
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nEnd."
    )


def test_weights_determine_whether_article_with_boilerplate_class_is_kept():
    page = f"<article class='promo'><p>{COMMENT_TEXT}</p></article><p>End.</p>"
    penalising_weights = TokenWeights({("doubtful", "word", "p"): (0, 1_000)})
    assert (main_text(page, TokenWeights()), main_text(page, penalising_weights)) == (
        COMMENT_TEXT,
        "End.",
    )


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#x1F600; &amp;lt; &eacute</p>", "a&b <i> 😀 &lt; é"),
        (
            "<P>one\n\t two&nbsp;<B>th</B>ree <i></i> </P>four<br/>five",
            "one two three\nfour\nfive",
        ),
        (
            '<p title="a > b">1 < 2<!-- <p>x</p> --> <a href=x>link</a></b></p>',
            "1 < 2 link",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ('<p>cut off <a href="', "cut off"),
        ("<p>before</p><script>never closed <p>x", "before"),
    ],
)
def test_handles_markup_entities_and_whitespace(weights, inner, text):
    assert main_text(f"<article>{inner}", weights) == text


def test_supervised_fit_learns_layout_without_semantic_tags(spark):
    def make_labelled_page(number: int) -> tuple[str, str]:
        article = f"<table><tr><td>{FIRST_PARAGRAPH}</td></tr><tr><td>Page {number}</td></tr></table>"
        return (
            f"{article}<blockquote>{COMMENT_TEXT}</blockquote>",
            f"{FIRST_PARAGRAPH}\nPage {number}",
        )

    fitted_weights = fit_token_weights(
        create_df(spark, "html string, t string", map(make_labelled_page, range(30))),
        "t",
    )
    unseen_page, expected = make_labelled_page(99)
    assert (
        main_text(unseen_page, fitted_weights)
        == expected
        != main_text(unseen_page, TokenWeights())
    )


def test_handles_edge_case_pages_extra_columns_and_empty_input(spark):
    cases = [
        (None, ""),
        ("", ""),
        (
            f"<nav>{MENU_HTML}</nav><article></article><footer>{COMMENT_TEXT}</footer>",
            "",
        ),
        *[("just text", "just text")] * 2,
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000, "deep"),
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
            "\n".join([FIRST_PARAGRAPH] * 20_000),
        ),
        ("<" * 100_000 + "<a " + "b='" * 50_001, "<" * 100_000),
    ]
    pages = with_extra_columns(create_df(spark, "html string, text string", cases))
    result = extract_main_text(
        pages.withColumn("text", pages.html), fit_token_weights(pages)
    )
    assert_rows_equal(result.select("html", "text"), cases)
    assert_extra_columns_preserved(result)
    assert (
        extract_main_text(pages.limit(0), fit_token_weights(pages.limit(0))).collect()
        == []
    )


def test_extracts_article_from_every_stored_page(spark, data_root):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    data_dir = str(data_root / "sf0.1")
    assert_rows_equal(
        page_main_texts(spark, data_dir),
        map(build_expected_row, stored_rows(data_dir, "pages")),
    )
