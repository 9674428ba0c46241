"""Company graph topologies that stress iterative algorithms. All names are fictional."""

from __future__ import annotations

import random
from collections import Counter
from operator import ne
from pathlib import Path

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from garimpo.catalog import JOBS
from garimpo.functions.sql import create_literal_df
from garimpo.operators import small_graphs
from garimpo.operators.graph import (
    connected_components,
    sum_descendant_weights,
    find_nearest_sources,
)
from garimpo.plans.network.identities import resolve_partner_identities
from garimpo.sources.scratch import SHARED_FOLDER_SETTING, materialize
from tests.support.compare import (
    assert_matches_reference,
    assert_same_rows,
    query,
    query_duckdb,
    settings,
)
from tests.support.costs import cost_of
from tests.support.parallel import JobResults
from tests.support.tables import (
    company,
    company_partner,
    instant,
    office,
    person_partner,
    root,
    write_tables,
)

GRAPH_JOBS = [
    "economic_groups",
    "ultimate_owners",
    "holding_portfolio_value",
    "referral_distance",
]


@pytest.fixture(scope="module")
def hard_graph(tmp_path_factory):
    chain = [company_partner(number, number + 1) for number in range(1, 40)]
    shortcut = [company_partner(3, 9)]
    cycle_below_chain = [
        company_partner(40, 41),
        company_partner(41, 42),
        company_partner(42, 40),
    ]
    ownerless_cycle = [
        company_partner(50, 51),
        company_partner(51, 50),
        company_partner(51, 52),
        company_partner(52, 52),
    ]
    diamond = [
        company_partner(60, 61),
        company_partner(60, 62),
        company_partner(61, 63),
        company_partner(62, 63),
        company_partner(64, 63),
    ]
    company_hub = [company_partner(n, 70) for n in range(71, 80)] + [
        company_partner(70, n) for n in range(80, 90)
    ]
    person_hub = [person_partner(number) for number in range(85, 130)]
    unregistered_edges = [
        company_partner(130, 999),
        company_partner(999, 131),
        person_partner(999, "OUTRA VUX"),
    ]
    partners = (
        chain + shortcut + cycle_below_chain + ownerless_cycle + diamond + company_hub
    )
    contract = {"registrado_em": instant("2026-07-01"), "convertido": True}
    return write_tables(
        tmp_path_factory.mktemp("graph"),
        estabelecimento=[office(number) for number in range(1, 135) if number % 7],
        empresas=[company(number) for number in range(1, 135)],
        socios=partners + person_hub + unregistered_edges,
        prospeccoes=[
            contract | {"contato_id": number, "cnpj_basico": root(number)}
            for number in (1, 61, 62, 75, 999)
        ],
    )


@pytest.fixture(scope="module")
def results(spark, hard_graph) -> JobResults:
    return JobResults(spark, [(name, hard_graph) for name in GRAPH_JOBS])


@pytest.mark.parametrize("name", GRAPH_JOBS)
def test_graph_jobs_handle_chains_cycles_diamonds_and_hubs(results, hard_graph, name):
    assert_matches_reference(results[name, hard_graph], hard_graph, name)


def test_distributed_graph_jobs_match_reference(spark, awkward_registry, monkeypatch):
    monkeypatch.setattr("garimpo.operators.keyed.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("garimpo.operators.graph.MAX_SMALL_COMPONENT", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job_results = JobResults(
            spark, [(name, awkward_registry) for name in GRAPH_JOBS]
        )

    for name in GRAPH_JOBS:
        assert_matches_reference(
            job_results[name, awkward_registry], awkward_registry, name
        )


def test_connected_components_handles_small_edge_batches(spark):
    # Seven interleaved chains: each vertex n has an edge to vertex n + 7.
    edges = spark.range(350).selectExpr("id AS a", "id + 7 AS b")
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64"}):
        actual = dict(connected_components(edges, chunk_edges=1).collect())

    assert len(actual) == 357
    assert len(set(actual.values())) == 7
    assert all(vertex % 7 == component % 7 for vertex, component in actual.items())


MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.minPartitionNum": "16",
}


def test_small_graph_in_many_partitions_needs_no_iterations(spark, tmp_path):
    edges = spark.range(350).selectExpr("id AS a", "id + 7 AS b")
    with settings(spark, MULTI_PARTITION_SETTINGS), cost_of(spark, tmp_path) as cost:
        components = connected_components(edges)

    groups = components.groupBy("component").agg({"vertex": "collect_list"}).collect()
    assert sorted(sorted(members) for _, members in groups) == [
        [*range(n, 357, 7)] for n in range(7)
    ]
    assert cost.jobs <= 5


def test_large_graph_is_contracted_before_single_task_step(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("garimpo.operators.graph.MAX_SMALL_COMPONENT", 100)
    edges = spark.range(350).selectExpr("id AS a", "id + 7 AS b")
    scratch_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_paths = set(scratch_dir.iterdir())
    with settings(spark, MULTI_PARTITION_SETTINGS), cost_of(spark, tmp_path) as cost:
        components = connected_components(edges)

    groups = components.groupBy("component").agg({"vertex": "collect_list"}).collect()
    assert sorted(sorted(members) for _, members in groups) == [
        [*range(n, 357, 7)] for n in range(7)
    ]
    assert 5 < cost.jobs <= 25
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1


def sum_by_transitive_closure(edges: set[tuple[int, int]]) -> Counter:
    closure = set(edges)
    while (
        new_pairs := {(a, d) for a, b in closure for c, d in edges if b == c and a != d}
        - closure
    ):
        closure |= new_pairs
    sums = Counter()
    for ancestor, vertex in closure:
        sums[ancestor] += 1_000 + vertex
    return sums


@given(
    st.sets(
        st.tuples(*[st.integers(0, 12)] * 2).filter(lambda edge: ne(*edge)), min_size=1
    )
)
@hypothesis.settings(max_examples=300, deadline=None)
def test_small_component_counts_each_descendant_once(links):
    edges = [
        {"parent": a, "child": b, "weight": 1_000 + b, "component": 0} for a, b in links
    ]
    sums = small_graphs.descendant_sums(pa.Table.from_pylist(edges)).to_pydict()
    assert dict(zip(*sums.values())) == sum_by_transitive_closure(links)


def test_connected_components_cleans_up_intermediate_results(spark):
    scratch_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_paths = set(scratch_dir.iterdir())
    connected_components(
        spark.range(500, numPartitions=8).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1


def test_nearest_source_search_continues_into_remaining_subgraph(spark, monkeypatch):
    monkeypatch.setattr("garimpo.operators.graph.MAX_SMALL_COMPONENT", 30)
    memberships = spark.range(20).selectExpr(
        "id AS hub", "explode(array(id, id + 1)) AS vertex"
    )
    sources = spark.range(0, 21, 20).toDF("vertex")
    vertices = spark.range(21).toDF("vertex")
    assert sorted(find_nearest_sources(memberships, sources, vertices).collect()) == [
        (vertex, *min((vertex, 0), (20 - vertex, 20))) for vertex in range(21)
    ]


def test_graph_with_hubs_counts_each_descendant_once(spark, monkeypatch):
    monkeypatch.setattr("garimpo.operators.graph.MAX_SMALL_COMPONENT", 11)
    rng = random.Random(0)
    links = {(rng.randrange(90), rng.randrange(90)) for _ in range(35)}
    for hub, neighbours in [(90, range(40)), (91, range(60, 90))]:
        links |= {(vertex, hub) for vertex in rng.sample(neighbours, 6)}
        links |= {(hub, vertex) for vertex in rng.sample(neighbours, 6)}
    links = {
        (parent, child)
        for parent, child in links | {(1, 90), (90, 1)}
        if parent != child
    }

    edges = materialize(create_literal_df(spark, ["parent", "child"], links))
    weights = spark.range(92).selectExpr("int(id) AS vertex", "1000 + id AS weight")

    assert dict(
        sum_descendant_weights(edges, weights, max_paths=20).collect()
    ) == sum_by_transitive_closure(links)


def test_incomplete_partner_rows_resolve_to_unique_match(spark, tmp_path):
    ana_cpf, shared_cpf = "***111111**", "***222222**"
    partners = {
        "ana": person_partner(1, "ANA BELO ZIR", ana_cpf),
        "ana respelled": person_partner(2, " Ana  Bélo Zir ", ana_cpf),
        "ana abbreviated": person_partner(3, "ANA B. ZIR", ana_cpf),
        "ana without number": person_partner(4, "ANA BELO ZIR", None),
        "namesake": person_partner(9, "ANA BELO ZIR", "***999999**"),
        "rui": person_partner(5, "RUI DOVA KEL", shared_cpf),
        "rui's double": person_partner(9, "RUI DRAX KEL", shared_cpf),
        "rui without name": person_partner(5, None, shared_cpf),
        "rui abbreviated nearby": person_partner(6, "RUI D. KEL", shared_cpf),
        "either rui": person_partner(8, "RUI D. KEL", shared_cpf),
        "other initial": person_partner(3, "ANA C. ZIR", ana_cpf),
        "nobody": person_partner(1, None, ""),
        "nobody else": person_partner(2, None, ""),
    }
    offices = [office(number) for number in (1, 2, 4, 5, 6)] + [
        office(9, municipio="0202")
    ]
    write_tables(tmp_path, socios=list(partners.values()), estabelecimento=offices)

    resolved_by_key = {
        row[:3]: row for row in resolve_partner_identities(spark, tmp_path).collect()
    }

    actual = {
        case: resolved_by_key[
            row["cnpj_basico"], row["cnpj_cpf_socio"], row["nome_socio"]
        ]
        for case, row in partners.items()
    }
    identity_groups = {
        frozenset(case for case in actual if actual[case].person_id == row.person_id)
        for row in actual.values()
    }
    assert {cases for cases in identity_groups if len(cases) > 1} == {
        frozenset({"ana", "ana respelled", "ana abbreviated", "ana without number"}),
        frozenset({"rui", "rui without name", "rui abbreviated nearby"}),
    }
    assert {
        case: row.matched_within for case, row in actual.items() if row.matched_within
    } == {
        "ana abbreviated": "country",
        "ana without number": "municipality",
        "rui without name": "company",
        "rui abbreviated nearby": "municipality",
    }


def test_name_matching_checks_every_given_token_and_allows_initials(spark, tmp_path):
    expected = {
        ("1", "RUI BELO C. KEL"): "RUI BELO C KEL",
        ("1", "RUI BRAGA C. KEL"): "RUI BRAGA COSTA KEL",
        ("2", "A. BELO ZIR"): "ANA BELO ZIR",
        ("2", "ANA BELO Z."): "ANA BELO ZIR",
        ("3", None): "EVA SILVA E SOUZA",
        ("3", "Eva S. Souza"): "EVA SILVA E SOUZA",
        ("4", "IVO E. DOS REIS"): "IVO ELIAS DOS REIS",
    }
    full_names = [
        "RUI BRAGA COSTA KEL",
        "ANA BELO ZIR",
        "EVA SILVA E SOUZA",
        "IVO ELIAS DOS REIS",
    ]
    partners = [person_partner(i, name, str(i)) for i, name in enumerate(full_names, 1)]
    partners += [
        person_partner(i, name, cpf) for i, (cpf, name) in enumerate(expected, 10)
    ]
    write_tables(tmp_path, socios=partners, empresas=list(map(company, range(1, 17))))

    resolved = (
        resolve_partner_identities(spark, tmp_path)
        .where("evidence <> 'complete'")
        .collect()
    )
    assert {row[1:3]: row.person_name for row in resolved} == expected

    groups = JOBS["resolved_economic_groups"](spark, tmp_path).where(
        f"cnpj_basico >= '{root(10)}'"
    )
    assert [int(row.group_id) for row in sorted(groups.collect())] == [
        10,
        1,
        2,
        2,
        3,
        3,
        4,
    ]


def test_identity_resolution_precision_and_recall_on_corrupted_rows(
    spark, large_registry, tmp_path
):
    rows = query_duckdb(
        large_registry,
        """SELECT DISTINCT cnpj_basico, identificador_de_socio, cnpj_cpf_socio, nome_socio
           FROM socios
           WHERE identificador_de_socio = '2' AND cnpj_cpf_socio <> ''
             AND regexp_full_match(nome_socio, '[A-Z]{2,} [A-Z]{2,} [A-Z]{2,}')
           ORDER BY ALL""",
    )
    # Synthetically corrupt each person's second row: abbreviate the name, or null the name or CPF.
    occurrences, true_names = Counter(), {}
    for i, row in enumerate(rows):
        cpf = row["cnpj_cpf_socio"]
        name = row["nome_socio"]
        occurrences[cpf, name] += 1
        if occurrences[cpf, name] == 2:
            first, middle, last = name.split()
            corrupted = [
                (cpf, f"{first} {middle[0]}. {last}"),
                (cpf, None),
                (None, name),
            ]
            row["cnpj_cpf_socio"], row["nome_socio"] = corrupted[i % 3]
            true_names[row["cnpj_basico"], *corrupted[i % 3]] = name

    resolved = resolve_partner_identities(spark, write_tables(tmp_path, socios=rows))

    matched = resolved.where("matched_within IS NOT NULL").collect()
    correct_count = sum(row.person_name == true_names[row[:3]] for row in matched)
    assert correct_count >= 0.99 * len(matched)
    assert correct_count >= 0.95 * len(true_names)


@pytest.mark.parametrize(
    "registry", ["small_registry", "awkward_registry", "empty_registry"]
)
def test_every_person_row_is_resolved_once(spark, request, registry):
    data_dir = request.getfixturevalue(registry)
    _, expected = query(
        data_dir,
        """SELECT cnpj_basico, cnpj_cpf_socio, nome_socio, count(*) FROM socios
           WHERE identificador_de_socio = '2' GROUP BY ALL""",
    )

    resolved = resolve_partner_identities(spark, data_dir).collect()

    assert_same_rows([row[:4] for row in resolved], expected)
    assert all(row.person_id for row in resolved)


def test_duplicate_partners_do_not_increase_corrected_score(spark, tmp_path):
    partners = [person_partner(1, "ANA BELO ZIR"), person_partner(1, "ANA B. ZIR")]
    partners += [person_partner(2), person_partner(2, "RUI KEL")]
    partners += [company_partner(9, 3), company_partner(9, 3), person_partner(3)]
    write_tables(
        tmp_path,
        estabelecimento=[office(number, cnae_fiscal=None) for number in (1, 2, 3)],
        empresas=[company(number) for number in (1, 2, 3)],
        socios=partners,
    )

    assert_same_rows(
        JOBS["corrected_partner_counts"](spark, tmp_path).collect(),
        [(root(1), 2, 1, 65, 50, True), (root(3), 3, 2, 65, 65, False)],
    )
