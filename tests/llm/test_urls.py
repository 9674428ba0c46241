"""Test URL rules, and check score propagation against a linear solver. All hosts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from garimpo.llm.urls import (
    UrlPolicy,
    extract_host_links,
    compute_host_reputation,
    evaluate_urls,
    url_verdicts,
)
from tests.llm.support import frame, generate_text, stored, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?q=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "x://example.com/de/a://b.org/fr/",
            "example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://É.org/fr/\nx#/", "É.org", "/fr/\nx", "org/fr/", "allow"),
        ("http://casino-x.org/fr/", "casino-x.org", "/fr/", "org/fr/", "allow"),
        ("http://casino-x.org/en/", "casino-x.org", "/en/", None, "block"),
        ("http://roads.org/en/", "roads.org", "/en/", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, [(None, url, None) for url, *_ in cases], SCHEMA), "host", "rule"
    )
    results = (
        evaluate_urls(pages_df).select("host", "path", "rule", "verdict").collect()
    )
    assert Counter(map(tuple, results)) == Counter(case[1:] for case in cases)


def test_extracts_only_followable_cross_host_links(spark):
    html = f"""<a href="/local"></a><A class=x HREF='//B.example?q'></A>
        <a href=http://c.example></a>
        <a rel="nofollow" href="https://d.example/"></a><!-- {make_html_links("e.example")} -->
        <script>'{make_html_links("f.example")}'</script><img src="https://g.example/i.png">
        {generate_text(1, 100_000)} {make_html_links("a.example", "h.example", "h.example")}"""
    links_df = extract_host_links(
        frame(spark, [(1, "http://a.example/", html), (2, None, html)], SCHEMA)
    )
    assert sorted(links_df.collect()) == [
        ("a.example", f"{name}.example") for name in "bch"
    ]


def test_scores_solve_the_pagerank_equations(spark):
    rng = random.Random(0)
    n_hosts = 30
    policy = UrlPolicy(damping=0.4, tolerance=1e-4)
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(60)} | {
        (n, 0) for n in range(1, 20)
    }
    seeds = {"trust": [1, 2, 3], "distrust": [0, 4]}
    listed_hosts = [(str(n), "allow") for n in [*seeds["trust"], 4]]
    listed_hosts += [(str(n), "block") for n in seeds["distrust"]]
    links_df = frame(
        spark,
        [(str(src), str(dst)) for src, dst in edges],
        "source string, target string",
    )
    results = compute_host_reputation(
        links_df, frame(spark, listed_hosts, "host string, verdict string"), policy
    ).collect()

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for name, matrix in (("trust", adjacency), ("distrust", adjacency.T)):
        transition = (
            policy.damping * (matrix / np.maximum(matrix.sum(1, keepdims=True), 1)).T
        )
        expected = np.linalg.solve(
            np.eye(n_hosts) - transition, np.isin(range(n_hosts), seeds[name])
        )
        scores = {int(row.host): row[name] for row in results}
        assert [scores.get(n, 0) for n in range(n_hosts)] == pytest.approx(
            expected, abs=5e-4
        )


def test_linking_to_spam_blocks_unless_trust_outweighs_it(spark):
    sites = {
        "casino.example/": make_html_links("victim.example"),
        "feeder.example/": make_html_links("casino.example"),
        "second.example/": make_html_links("feeder.example"),
        "paper.example/": make_html_links("casino.example"),
        "library.org/fr/": make_html_links("paper.example"),
        "victim.example/": "",
        "fan.example/": make_html_links("listed.example"),
    }
    pages_df = frame(
        spark, [(0, f"https://{url}", html) for url, html in sites.items()], SCHEMA
    )
    blocklist_df = frame(
        spark, [("Listed.example", "block")], "host string, verdict string"
    )
    blocked = (
        evaluate_urls(pages_df, listed_hosts=blocklist_df)
        .where("verdict = 'block'")
        .collect()
    )
    assert {row.host.split(".")[0] for row in blocked} == {
        "casino",
        "feeder",
        "second",
        "fan",
    }


@pytest.mark.parametrize("unlinked", [0, 20_000])
def test_unlinked_seeds_do_not_affect_distrust_along_a_chain(spark, unlinked):
    chain = {"c": "b", "b": "a", "a": "casino", "casino": "casino"}
    rows = [
        (0, f"https://{src}.example/", make_html_links(f"{dst}.example"))
        for src, dst in chain.items()
    ]
    rows += [(1, f"https://host{n}.net/", None) for n in range(unlinked)]
    results = evaluate_urls(frame(spark, rows, SCHEMA)).where("page_id = 0").collect()
    assert {row.host.split(".")[0]: (row.verdict, row.distrust) for row in results} == {
        name: ("block", pytest.approx(0.85**hops))
        for hops, name in enumerate(reversed(chain))
    }


def test_distrust_propagates_through_large_link_farm_to_owner(spark):
    farm_hosts = [f"farm{n}" for n in range(20_000)]
    edges = [(host, "casino") for host in farm_hosts] + [
        ("owner", host) for host in farm_hosts
    ]
    blocklist = [
        ("casino", "block"),
        *((f"unlinked{n}", "block") for n in range(20_000)),
    ]
    reputation_df = compute_host_reputation(
        frame(spark, edges, "source string, target string"),
        frame(spark, blocklist, "host string, verdict string"),
    )
    owner_rows = (
        reputation_df.where("host = 'owner'")
        .select("distrust", "host_verdict")
        .collect()
    )
    assert owner_rows == [(pytest.approx(0.85**2), "block")]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_urls(frame(spark, [], SCHEMA)).collect() == []


def test_sample_corpus_has_one_verdict_per_page(spark, corpus):
    results = url_verdicts(spark, corpus).collect()
    assert sorted(row.page_id for row in results) == sorted(
        row["page_id"] for row in stored(corpus, "pages")
    )
    assert {row.verdict for row in results if row.rule is None} == {"allow", "block"}
