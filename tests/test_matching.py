"""Tests for name similarity and nearest-customer matching against brute-force baselines."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import defaultdict

import pytest

from garimpo.functions.sql import create_literal_df
from garimpo.operators.nearest import join_nearest_neighbor
from garimpo.operators.similarity import find_similar_pairs
from garimpo.plans.quality.duplicates import similar_company_names
from garimpo.plans.sales.targeting import lookalike_leads
from tests.support.compare import (
    compute_profile_coordinates,
    query_duckdb,
    run_reference_query,
)

REGISTRIES = ["small_registry", "awkward_registry", "empty_registry"]


def brute_force_similar_pairs(rows: list[tuple]) -> dict[tuple, float]:
    """Find same-group pairs of (group, key, name) rows with trigram Jaccard similarity >= 0.8."""
    groups = defaultdict(dict)
    for group, key, name in rows:
        if name and len(name) >= 3:
            groups[group][key] = {name[i : i + 3] for i in range(len(name) - 2)}
    return {
        (group, a, b): similarity
        for group, trigrams in groups.items()
        for a, b in itertools.combinations(sorted(trigrams), 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.8
    }


def assert_high_recall(actual: list, expected: dict[tuple, float]) -> None:
    reported = {row[:3]: row.similarity for row in actual}
    assert len(reported) == len(actual)
    assert reported.items() <= expected.items()
    missed = [
        similarity for pair, similarity in expected.items() if pair not in reported
    ]
    assert len(missed) <= 0.02 * len(expected)
    assert 1.0 not in missed


@pytest.mark.parametrize("registry", REGISTRIES)
def test_similar_company_names(spark, request, registry):
    data_dir = request.getfixturevalue(registry)
    names = [
        (
            row["municipio"],
            row["cnpj_basico"],
            re.sub(" +", " ", name.upper().strip(" ")),
        )
        for row in run_reference_query(data_dir, "extract_region")
        if (name := row["razao_social"])
    ]
    assert_high_recall(
        similar_company_names(spark, data_dir).collect(),
        brute_force_similar_pairs(names),
    )


def test_bucket_splitting_and_tiling_preserve_all_pairs(spark):
    # Synthetic names with a long common suffix, plus edge cases for trigram extraction.
    rng = random.Random(0)
    names = [
        "".join(rng.choices("ABCDE", k=rng.randint(1, 7)))
        + " COMÉRCIO DE PEÇAS E SERVIÇOS LTDA"
        for _ in range(150)
    ]
    names += [
        "ABC",
        "ABC",
        "AB",
        "AB",
        None,
        "😀😀😀",
        "😀😀😀😀",
        "A\nB",
        "A\nB",
        "XY" * 9_000,
        "XYXY",
    ]
    rows = [("g", f"{i:03d}", name) for i, name in enumerate(names)] + [
        ("h", "999", "ABC")
    ]
    df = create_literal_df(spark, ["place", "key", "name"], rows)

    baseline_pairs = find_similar_pairs(
        df, "place", "key", 0.8, crowded=10_000, tile=10_000
    ).collect()
    tiled_pairs = find_similar_pairs(
        df, "place", "key", 0.8, crowded=2, tile=2
    ).collect()

    assert sorted(tiled_pairs) == sorted(baseline_pairs)
    assert_high_recall(tiled_pairs, brute_force_similar_pairs(rows))


@pytest.mark.parametrize("registry", REGISTRIES)
def test_lookalike_leads(spark, request, registry):
    data_dir = request.getfixturevalue(registry)
    companies = {
        row["cnpj_basico"]: row for row in run_reference_query(data_dir, "best_rows")
    }
    converted = {
        row["cnpj_basico"]
        for row in query_duckdb(data_dir, "FROM prospeccoes WHERE convertido")
    }
    points = {key: compute_profile_coordinates(row) for key, row in companies.items()}
    customers = defaultdict(set)
    for key in converted & companies.keys():
        customers[companies[key]["setor_nome"]].add(key)

    actual = lookalike_leads(spark, data_dir).collect()

    assert sorted(row.cnpj_basico for row in actual) == sorted(
        key
        for key, row in companies.items()
        if row["score"] >= 61 and key not in converted and customers[row["setor_nome"]]
    )
    for lead, sector, customer, distance in actual:
        assert customer in customers[sector]
        assert distance == pytest.approx(math.dist(points[lead], points[customer]))
        assert distance <= 0.05 + min(
            math.dist(points[lead], points[c]) for c in customers[sector]
        )


def test_nearest_neighbor_join_handles_dense_duplicate_and_outlier_points(spark):
    rng = random.Random(0)
    candidates = [("g", i, rng.gauss(0, 0.3), rng.gauss(0, 0.3)) for i in range(1_500)]
    query_points = [("g", rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(200)]
    query_points += [("g", 300.0, -7.0), ("g", 0.0, 0.0), ("g", 0.0, 0.0)]

    actual = join_nearest_neighbor(
        create_literal_df(
            spark, ["kind", "x", "y"], [*query_points, ("without sites", 0.0, 0.0)]
        ),
        create_literal_df(spark, ["kind", "name", "x", "y"], candidates),
        "kind",
        ["x", "y"],
        "name",
        tolerance=0.05,
    ).collect()

    assert sorted(row[:3] for row in actual) == sorted(query_points)
    for row in actual:
        assert row.distance <= 0.05 + min(
            math.dist(row[1:3], c[2:]) for c in candidates
        )
