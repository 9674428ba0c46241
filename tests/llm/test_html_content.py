"""Tests for main text extraction on synthetic pages with known article text."""

from __future__ import annotations

import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from garimpo.llm.html_content import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
    main_texts,
)
from garimpo.llm.html_tokens import tokenize_page
from tests.llm.support import frame, generate_text, stored, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
STORY = generate_text(1, 40)
PAGE_WITH_BOILERPLATE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{ x: "<p>" }}</style></head>
<body class="has-sidebar"><header><h1>Site</h1>
<nav><ul><li><a href="/">Home<li><a>News</ul></nav></header>
<div id="cookieNotice"><p>{generate_text(2, 30)}</p><button>OK</button></div>
<main><article class="post tag-social"><header><h1>Fish &amp; chips</h1></header>
<p title="a>b">One <b>bo</b>ld
   word,&nbsp;a <a href="/x">link</a> and<br>1 < 2.<script>let p = "</p>";</script>
<div class="ad-slot">{generate_text(3, 30)}</div><!-- <p>gone</p> --><aside>{generate_text(4, 30)}</aside>
<ul><li>first<li>second</ul><p hidden>unseen</p><form><label>Mail</label><input></form>
<p>{STORY}<br><br>End.</p><footer>Share</footer>
<section class="comments"><p>{generate_text(5, 90)}</p></section><article><p>A reply</p></article>
</article><div><p>{generate_text(6, 90)}</p></div></main><footer>&copy; Site</footer>"""


def unmarked_page(seed):
    """Return the HTML and article text of a page built from plain divs, with no semantic markup."""
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return generate_text(rng.getrandbits(30), rng.randint(min_words, max_words))

    def make_menu():
        return "".join(
            f"<li><a href='/'>{make_text(1, 12)}</a></li>"
            for _ in range(rng.randint(3, 9))
        )

    title, *paragraphs = make_text(2, 8), *(
        make_text(1, 60) for _ in range(rng.randint(2, 9))
    )
    html = f"""<div><ul>{make_menu()}</ul></div><div>{make_text(10, 40)}</div>
        <div><h2>{title}</h2>{"".join(f"<p>{text}</p>" for text in paragraphs)}
        <h4>More stories</h4><ul>{make_menu()}</ul></div>
        <div>{make_text(10, 40)}</div><div><ul>{make_menu()}</ul></div>"""
    return html, "\n\n".join([title, *paragraphs])


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[index] for index in find_max_subarray(scores)) == max(sums)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            PAGE_WITH_BOILERPLATE,
            [
                "Fish & chips",
                "One bold word, a link and 1 < 2.",
                "first",
                "second",
                STORY,
                "End.",
            ],
        ),
        (
            f"<form><div class='sidebar-wrap'><nav>a</nav><h1>T</h1><p>{STORY}</div></form>",
            ["T", STORY],
        ),
        (
            f"<article>{generate_text(2, 99)}</article><article><h1>T</h1><p>{STORY}</article>",
            ["T", STORY],
        ),
        (
            f"<div role=main><table><tr><td>a<td>b<tr><td>{STORY}</table></div><p>out",
            ["a", "b", STORY],
        ),
        (
            f"<nav>a</nav><article class='comments-open'><h2>T</h2><p>{STORY}",
            ["T", STORY],
        ),
        (
            f"<div class=post-header><h1>T</h1></div><p>{generate_text(2, 12)}<div id=comments>"
            f"<article>{STORY}",
            ["T", generate_text(2, 12)],
        ),
        (
            f"<ul><li><a>{STORY}</a></ul><h1>T</h1><p>{STORY}<div><p>{generate_text(2, 12)}",
            ["T", STORY],
        ),
        (
            f"<table><td><h1>T</h1>{STORY}<br><br>End.<td>{generate_text(2, 20)}",
            ["T", STORY, "End."],
        ),
        (
            f"<div><h1>T</h1><div class=a><p>{STORY}</div><div class=a><p>{generate_text(2, 9)}</div></div>"
            f"<div class=b><div class=c><b>Reader</b><p>{generate_text(3, 60)}</div></div>",
            ["T", STORY, generate_text(2, 9)],
        ),
        (
            f"<main><h1>T</h1><p>{STORY}</p><article>{generate_text(2, 20)}</article>",
            ["T", STORY],
        ),
        ("plain &lt;text&gt; &#x1F642; &amp;amp;", ["plain <text> 🙂 &amp;"]),
        ("</p></div><p>kept<script>never closed", ["kept"]),
        ("<nav>only a menu</nav>", []),
    ],
)
def test_extracts_article_without_boilerplate(html, blocks):
    assert extract_page_text(tokenize_page(html), {}) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        "<div>",
        "<b>x",
        "</i>",
        "<!--",
        '<a b="',
        "<p><b>",
        "<nav><h1>x",
        "9",
    ],
)
def test_pathological_markup_takes_linear_time(unit):
    assert isinstance(extract_page_text(tokenize_page("&#" + unit * 50_000), {}), str)


def test_fitted_weights_extract_article_from_held_out_pages(spark):
    train_df = frame(
        spark, map(unmarked_page, range(100)), "html string, answer string"
    )
    weights = fit_weights(train_df, "answer")
    assert all(
        (score < 0) == (kind == "tag") for (_, kind, _), score in weights.items()
    )

    held_out = [
        (tokenize_page(html), text)
        for html, text in map(unmarked_page, range(100, 300))
    ]
    n_correct_fitted, n_correct_baseline = (
        sum(extract_page_text(page, w) == text for page, text in held_out)
        for w in (weights, {})
    )
    assert n_correct_fitted >= 196 and n_correct_baseline < 100


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 200_000)
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p>🙂"),
        (2, "u", "<p>🙂"),
        (3, "u", f"<main>{long_text}"),
    ]
    pages = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "text", "n_chars", "answer"
    )
    assert Counter(
        map(tuple, extract_main_text(pages, fit_weights(pages)).collect())
    ) == {
        (None, None, "", 0): 1,
        (1, "u", "", 0): 1,
        (2, "u", "🙂", 1): 2,
        (3, "u", long_text, len(long_text)): 1,
    }


def test_empty_input_returns_no_rows(spark):
    pages = frame(spark, [], SCHEMA)
    assert extract_main_text(pages, fit_weights(pages)).collect() == []


def test_extracts_sample_corpus_with_and_without_article_tags(spark, corpus):
    text_by_page_id = {
        row.page_id: row.text for row in main_texts(spark, corpus).collect()
    }
    weights = fit_weights(
        spark.read.parquet(str(corpus / "pages.parquet")).where("page_id % 2 = 0")
    )
    for page in stored(corpus, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        expected = "\n\n".join(filter(None, blocks))
        assert text_by_page_id[page["page_id"]] == expected
        assert (
            extract_page_text(
                tokenize_page(page["html"].replace("article>", "div>")), weights
            )
            == expected
        )
