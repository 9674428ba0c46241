"""URL filtering by rules and link-graph reputation, using only built-in Spark expressions.

Trust is a personalised PageRank propagated along links from trusted hosts, on the assumption that
good sites link to good sites. Distrust propagates backwards from blocked hosts, so a host is
penalised for linking to spam but not for receiving links from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.errors import ConfigurationError
from garimpo.functions.sql import exprs, literal, format_literals
from garimpo.llm.corpus import read_table, tune_session
from garimpo.operators.keyed import broadcast_if_small, join_aggregate
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import IterationCheckpoint, materialize, staged

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")
_COMMENT_OR_SCRIPT_PATTERN = r"<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
# Comments and scripts are matched only to skip the links inside them.
_ANCHOR_PATTERN = literal(rf"(?is){_COMMENT_OR_SCRIPT_PATTERN}|<a(\s[^<>]*//[^<>]*)")
_LINKED_HOST_PATTERN = literal(
    r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
)
# Values of the rel attribute that mark a link as not being an endorsement.
_NOFOLLOW_PATTERN = literal(
    r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|ugc|sponsored)\b"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlPolicy:
    """URL rules, blocked hostname keywords and score propagation settings.

    Every seed starts with a score of 1, regardless of graph size. A host is blocked if its distrust
    is at least ``min_distrust`` and exceeds its trust. Propagation stops once further iterations
    could add less than ``tolerance`` to the sum of all scores, so every score is within
    ``tolerance`` of its converged value for any number of seeds.
    """

    rules: tuple[UrlRule, ...] = (
        UrlRule(BLOCK, "net", "/"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(BLOCK, "example.com", "/de/"),
        UrlRule(ALLOW, "org", "/fr/"),
    )
    blocked_words: tuple[str, ...] = (
        "ads",
        "adult",
        "bets",
        "casino",
        "malware",
        "phishing",
        "pills",
        "porn",
        "spam",
        "xxx",
    )
    damping: float = 0.85
    min_distrust: float = 0.1
    tolerance: float = 0.001

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ConfigurationError(
                "Damping must be from 0 to below 1, and the tolerance positive"
            )
        if any(rule.verdict not in (ALLOW, BLOCK) for rule in self.rules):
            raise ConfigurationError(f"A rule's verdict is {ALLOW} or {BLOCK}")


DEFAULT_POLICY = UrlPolicy()


def url_verdicts(
    spark: SparkSession, data_dir: PathLike, *, policy: UrlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation."""
    return evaluate_urls(read_table(spark, data_dir, "pages"), policy)


def evaluate_urls(
    pages: DataFrame,
    policy: UrlPolicy = DEFAULT_POLICY,
    listed_hosts: DataFrame | None = None,
) -> DataFrame:
    """Return each page's ``host``, ``path``, ``rule``, ``verdict`` and host reputation scores.

    A host is a blocked seed if its name contains a blocked word or the rules block all its pages.
    Otherwise, it is a trusted seed if a rule allows any of its pages. ``listed_hosts`` supplies any
    number of extra seeds as ``host`` and ``verdict`` rows. Blocking takes precedence on conflict.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Null HTML has no
    links. Ties in rule length go to the first rule. Duplicate rows are each evaluated, but links
    between hosts are deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    pages_with_rules = pages.selectExpr(
        "page_id",
        f"{_extract_url_host()} AS host",
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 2) AS path",
    ).selectExpr("*", f"inline(array({_match_longest_rule(policy.rules)}))")

    seeds = _label_seed_hosts(pages_with_rules, policy)
    if listed_hosts is not None:
        seeds = seeds.union(
            listed_hosts.selectExpr(f"{_ascii_lower('host')} AS host", "verdict")
        )
    hosts = materialize(
        compute_host_reputation(extract_host_links(pages), seeds, policy)
    )
    return pages_with_rules.join(
        broadcast_if_small(hosts, hosts.count()), "host", "left"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, host_verdict, '{ALLOW}') AS verdict",
        "coalesce(trust, 0) AS trust",
        "coalesce(distrust, 0) AS distrust",
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct ``source`` to ``target`` host links, excluding self and nofollow links."""
    targets_sql = f"""transform(
        filter(regexp_extract_all(html, {_ANCHOR_PATTERN}, 1), anchor -> anchor NOT RLIKE {_NOFOLLOW_PATTERN}),
        anchor -> regexp_extract(anchor, {_LINKED_HOST_PATTERN}, 1)
    )"""
    return (
        pages.selectExpr(
            f"{_extract_url_host()} AS source", f"explode({targets_sql}) AS target"
        )
        .selectExpr("source", f"{_ascii_lower('target')} AS target")
        .where("source <> target AND source <> '' AND target <> ''")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, policy: UrlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``host_verdict`` for each ``host`` reached from a seed.

    A score is the sum of the contributions received over all iterations. Each iteration splits a
    host's damped score delta evenly across its links, propagating trust and distrust together. Only
    the previous iteration's deltas are joined to the links, and contributions are summed before the
    shuffle, so high-degree hosts do not cause skew.
    """
    tune_session(links.sparkSession)
    seeds = materialize(
        seeds.where(f"host <> '' AND verdict IN ('{ALLOW}', '{BLOCK}')")
        .groupBy("host")
        .agg(F.expr(f"bool_and(verdict = '{ALLOW}') AS is_trust"))
    )
    node_key = ["is_trust", "host"]
    edges = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, next_host)"
    )
    # Bound the total delta, not each host's: many small contributions can add up at one host.
    convergence_threshold = policy.tolerance * (1 - policy.damping)
    agg_exprs = exprs("sum(score) AS score", "sum(arrived) AS arrived")
    with staged(edges) as edges, staged(edges.groupBy(*node_key).count()) as degrees:
        scores, checkpoint = (
            seeds.selectExpr(*node_key, "1d AS score", "1d AS arrived"),
            IterationCheckpoint(),
        )
        while (
            scores.selectExpr("coalesce(sum(arrived), 0)").head()[0]
            > convergence_threshold
        ):
            contrib_sql = f"{literal(policy.damping)} * arrived / count AS share"
            contribs = (
                scores.where("arrived > 0")
                .join(degrees, node_key)
                .selectExpr(*node_key, contrib_sql)
            )
            edge_contribs = join_aggregate(edges, contribs, node_key, "inner")
            deltas = edge_contribs.select("is_trust", "next_host", "share", "share")
            prev_scores = scores.withColumn("arrived", F.lit(0.0))
            scores = checkpoint.store(
                prev_scores.union(deltas).groupBy(*node_key).agg(*agg_exprs)
            )

    score_exprs = (
        "sum(IF(is_trust, score, 0)) AS trust",
        "sum(IF(is_trust, 0, score)) AS distrust",
    )
    is_distrusted = f"distrust >= {literal(policy.min_distrust)} AND distrust > trust"
    return (
        scores.groupBy("host")
        .agg(*exprs(*score_exprs))
        .join(seeds, "host", "left")
        .selectExpr(
            "host",
            "trust",
            "distrust",
            f"IF(is_trust IS FALSE OR {is_distrusted}, '{BLOCK}', '{ALLOW}') AS host_verdict",
        )
    )


def _label_seed_hosts(pages_with_rules: DataFrame, policy: UrlPolicy) -> DataFrame:
    verdict_sql = f"""CASE
        WHEN arrays_overlap(split(host, '[^a-z]+'), array({format_literals(policy.blocked_words)}))
            OR bool_and(verdict <=> '{BLOCK}') THEN '{BLOCK}'
        WHEN bool_or(verdict = '{ALLOW}') THEN '{ALLOW}'
    END AS verdict"""
    return pages_with_rules.groupBy("host").agg(F.expr(verdict_sql))


def _match_longest_rule(rules: Sequence[UrlRule]) -> str:
    """Build SQL for a (``rule``, ``verdict``) struct of the longest match on host and path."""
    match_exprs = [
        f"""IF(
            endswith('.' || host, {literal(f".{host.lower()}")})
                AND startswith(path, {literal(path)}),
            named_struct('rule', {literal(host + path)}, 'verdict', '{verdict}'),
            NULL
        )"""
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    no_match_sql = "named_struct('rule', string(NULL), 'verdict', string(NULL))"
    return f"coalesce({', '.join([*match_exprs, no_match_sql])})"


def _extract_url_host() -> str:
    return _ascii_lower(
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 1)"
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
