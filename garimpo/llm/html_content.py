"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words get positive scores and tags negative ones, based on how often tokens with the same features
are article content on labelled pages. A linear scan finds the contiguous span with the highest sum.

The method follows Pasternack and Roth, "Extracting Article Text from the Web with Maximum
Subsequence Segmentation" (WWW 2009).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from garimpo.llm.batches import Batches, rows_to_batch, split_batches
from garimpo.llm.corpus import read_table, tune_session
from garimpo.llm.html_tokens import (
    BLOCK_TAGS,
    BOILERPLATE_TAG,
    PROSE_WORDS,
    Page,
    Token,
    tokenize_page,
)
from garimpo.sources.files import PathLike

# Penalty for a tag that is never article content, relative to a word that always is.
TAG_COST = 3.25
# Score multiplier for headline words, as headlines are short and often separated from the body.
HEADLINE_WEIGHT = 5

# Tags common in prose, which the prior treats as likely article content.
_PROSE_TAGS = frozenset(
    """abbr b blockquote br cite code em h1 h2 h3 h4 h5 h6 i li mark ol p pre q strong sub sup u
    ul""".split()
)
# Pseudocount for the prior, in tokens. It is small, so the prior dominates only for rare features.
_PRIOR_TOKENS = 5


class Feature(NamedTuple):
    """Feature key used to score a token. Cardinality is at most a few thousand for any input.

    ``place`` is inside or outside, relative to the article element declared in the markup. If there
    is no such element, it is core or rest. ``kind`` is tag, link, phrase or prose.
    """

    place: str
    kind: str
    name: str


Weights = Mapping[tuple[str, str, str], float]

_COUNT_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in Feature._fields),
        ("hits", pa.int64()),
        ("seen", pa.int64()),
    ]
)


def main_texts(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Extract every page's article, using weights fitted on pages with explicit article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights(pages))


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per page with ``page_id``, ``url``, the article ``text`` and its ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. HTML that is null or has no words yields an empty string. Pages are never
    truncated. Ties between spans go to the earliest. Rows are processed independently, other
    columns are ignored, and an empty input gives an empty result.
    """

    def extract_texts(batches: Batches) -> Batches:
        for batch in split_batches(batches, "html"):
            texts = [
                extract_page_text(tokenize_page(html), weights)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    tune_session(pages.sparkSession)
    key_ddl = pages.select("page_id", "url").schema.toDDL()
    texts = pages.select("page_id", "url", "html").mapInArrow(
        extract_texts, f"{key_ddl}, text string"
    )
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def fit_weights(pages: DataFrame, label_col: str | None = None) -> Weights:
    """Fit a score for each feature from token counts over all labelled pages.

    ``label_col`` names a column with the ground-truth main text. Pages without a label are labelled
    from their article markup, or skipped if they have none. Each page is also counted with its
    article markup ignored, to learn weights for pages that lack it.
    """

    def count_features(batches: Batches) -> Batches:
        positives, totals = Counter(), Counter()
        for batch in split_batches(batches, "html"):
            for html, label_text in zip(*batch.to_pydict().values()):
                page = tokenize_page(html)
                unmarked_page = page._replace(article=0)
                for token, is_content in zip(
                    page.tokens, _label_tokens(page, label_text)
                ):
                    count = 1 if token.text is None else token.n_words
                    for feature in {
                        _extract_feature(token, page),
                        _extract_feature(token, unmarked_page),
                    }:
                        totals[feature] += count
                        positives[feature] += count * is_content
        yield rows_to_batch(
            [(*feature, positives[feature], n) for feature, n in totals.items()],
            _COUNT_SCHEMA,
        )

    tune_session(pages.sparkSession)
    labels = pages[label_col] if label_col else F.lit(None).cast("string")
    counts = (
        pages.select("html", labels.alias("answer"))
        .mapInArrow(count_features, from_arrow_schema(_COUNT_SCHEMA))
        .groupBy(*Feature._fields)
        .sum("hits", "seen")
    )
    return {
        tuple(row[:3]): _score_feature(Feature(*row[:3]), *row[3:])
        for row in counts.collect()
    }


def extract_page_text(page: Page, weights: Weights) -> str:
    """Return the text of the page's highest-scoring span, expanded to block boundaries."""
    scores = []
    for token in page.tokens:
        feature = _extract_feature(token, page)
        score = weights.get(feature) or _score_feature(feature)
        scores.append(score if token.text is None else score * token.n_words)
    best_span = find_max_subarray(scores)
    return "\n\n".join(
        text
        for block, text in _iter_text_blocks(page.tokens)
        if block.start < best_span.stop and best_span.start < block.stop
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the maximum-sum subarray, empty if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, index + 1)
            best_sum = running_sum
    return best_span


def _extract_feature(token: Token, page: Page) -> Feature:
    if page.article:
        region = "inside" if token.container == page.article else "outside"
    else:
        region = "core" if token.box in page.core else "rest"
    if token.text is None:
        return Feature(region, "tag", token.name)
    kind = (
        "link"
        if token.in_link
        else "prose" if token.n_words >= PROSE_WORDS else "phrase"
    )
    return Feature(region, kind, token.name)


def _score_feature(feature: Feature, n_positive: int = 0, n_total: int = 0) -> float:
    """Score a word by its smoothed content probability p, or a tag by ``-TAG_COST * (1 - p)``."""
    content_prob = (n_positive + _PRIOR_TOKENS * _get_prior(feature)) / (
        n_total + _PRIOR_TOKENS
    )
    if feature.kind == "tag":
        return -TAG_COST * (1 - content_prob)
    return HEADLINE_WEIGHT * content_prob if feature.name == "h1" else content_prob


def _get_prior(feature: Feature) -> float:
    if feature.place in ("inside", "outside"):
        return 0.99 if feature.place == "inside" else 0.001
    is_headline = feature.name == "h1" and feature.kind != "link"
    if feature.place == "rest" and not is_headline:
        return 0.5 if feature.kind == "tag" and feature.name in _PROSE_TAGS else 0.1
    if feature.kind == "tag":
        return 0.97 if feature.name in _PROSE_TAGS else 0.6
    return 0.2 if feature.kind == "link" else 0.9


def _label_tokens(page: Page, label_text: str | None) -> list[bool]:
    """Return a content flag per token, or an empty list if the page cannot be labelled."""
    if label_text is None:
        return [
            token.container == page.article for token in page.tokens if page.article
        ]
    label_blocks = set(label_text.split("\n\n"))
    matches = [
        block for block, text in _iter_text_blocks(page.tokens) if text in label_blocks
    ]
    content_span = range(matches[0].start, matches[-1].stop) if matches else range(0)
    return [index in content_span for index in range(len(page.tokens))]


def _iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token index range and whitespace-normalized text of each non-empty block.

    A single ``<br>`` counts as whitespace; a second consecutive one ends the block.
    """
    start, parts, after_break = 0, [], False
    for index, token in enumerate([*tokens, Token("body", 0, 0)]):
        if token.text is not None:
            parts.append(token.text)
            after_break = after_break and not token.n_words
        elif token.name == "br" and not after_break:
            parts.append(" ")
            after_break = True
        elif token.name in BLOCK_TAGS or token.name in ("br", BOILERPLATE_TAG):
            if text := " ".join("".join(parts).split()):
                yield range(start, index), text
            start, parts, after_break = index + 1, [], False
