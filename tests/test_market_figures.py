"""Tests for the headline metrics at the scale of a real nine-municipality market.

Each count is produced by repeating one synthetic company, since rows are not deduplicated.
"""

from __future__ import annotations

from garimpo.catalog import JOBS
from garimpo.operators import checks
from garimpo.plans.funnel import Funnel
from tests.support.tables import company, office, person_partner, write_tables

# Per municipality, largest first: High Ticket companies and their Hot Leads, the same for Low
# Ticket, and the minimum and maximum company counts expected from external estimates.
MUNICIPALITIES = [
    (5_899, 4_378, 72_573, 6_453, 70_000, 115_000),
    (1_656, 1_176, 56_107, 2_082, 40_000, 80_000),
    (723, 566, 47_108, 1_365, 35_000, 65_000),
    (1_127, 773, 42_284, 1_563, 30_000, 55_000),
    (311, 226, 14_608, 536, 10_000, 22_000),
    (347, 298, 12_970, 497, 10_000, 22_000),
    (300, 211, 10_727, 587, 7_000, 18_000),
    (599, 368, 10_252, 678, 7_000, 18_000),
    (206, 159, 9_359, 326, 6_000, 16_000),
]
# Company count per sector, largest first, keyed by one of the sector's CNAE divisions.
SECTORS = {
    **{
        47: 71_416,
        82: 36_058,
        56: 32_932,
        96: 31_738,
        49: 30_021,
        41: 22_585,
        10: 18_640,
    },
    **{69: 18_402, 85: 11_726, 86: 9_540, 62: 6_959, 68: 3_899, 93: 3_612, 64: 3_425},
    **{97: 2_391, 38: 656, 1: 549, 8: 134, 35: 56, 84: 25},
}


def test_market_size_ranking_and_validation(spark, tmp_path):
    tables = {name: [] for name in ("estabelecimento", "empresas", "socios")}
    region, volumes = [], []
    for i, (high, high_hot, low, low_hot, min_count, max_count) in enumerate(
        MUNICIPALITIES
    ):
        name, code = f"CIDADE {9 - i}", f"100{i}"
        region.append({"rf": code, "municipio_nome": name})
        volumes.append(
            {"municipio_nome": name, "minimo": min_count, "maximo": max_count}
        )
        profiles = [("05", "47", high_hot), ("05", None, high - high_hot)]
        profiles += [("01", "47", low_hot), ("01", None, low - low_hot)]
        for number, (size, activity, num_rows) in enumerate(profiles, 4 * i):
            head_office = office(number, municipio=code, cnae_fiscal=activity)
            tables["estabelecimento"] += [head_office] * num_rows
            tables["empresas"].append(company(number, porte_empresa=size))
            tables["socios"] += [person_partner(number)] * 2
    write_tables(tmp_path, municipios_dim=region, volumes_esperados=volumes, **tables)

    assert sorted(JOBS["executive_totals"](spark, tmp_path).collect()) == [
        ("High Ticket", 11_168, 8_155, 536_064_000, 391_440_000),
        ("Low Ticket", 275_988, 14_087, 993_556_800, 50_713_200),
    ]
    tam_rows = JOBS["tam_by_municipality"](spark, tmp_path).orderBy("posicao").collect()
    assert [row.quantidade for row in tam_rows] == [
        n for row in MUNICIPALITIES for n in (row[0], row[2])
    ]

    funnel = Funnel(spark, tmp_path)
    results_df = checks.check_companies(
        funnel.prepared, funnel.registry.expected_volumes, funnel.rules
    )
    share, *volumes = results_df.orderBy("check_name").collect()
    assert [row.status for row in [share, *volumes]] == ["ok"] * 10
    assert round(share.observed, 1) == 3.9


def test_top_sectors_ranking_and_shares(spark, tmp_path):
    offices = []
    for division, num_rows in SECTORS.items():
        offices += [office(division, cnae_fiscal=f"{division:02d}00000")] * num_rows
    write_tables(
        tmp_path, estabelecimento=offices, empresas=list(map(company, SECTORS))
    )

    top_sectors = JOBS["top_sectors"](spark, tmp_path).orderBy("posicao").collect()

    assert [
        (row.secao_nome, round(row.share_pct, 1), row.bar_length) for row in top_sectors
    ] == [
        ("Comércio", 23.4, 20),
        ("Serviços Administrativos", 11.8, 10),
        ("Alojamento e Alimentação", 10.8, 9),
        ("Outros Serviços", 10.4, 8),
        ("Transporte e Armazenagem", 9.9, 8),
        ("Construção", 7.4, 6),
        ("Indústria de Transformação", 6.1, 5),
        ("Atividades Profissionais", 6.0, 5),
        ("Educação", 3.8, 3),
        ("Saúde e Serviços Sociais", 3.1, 2),
    ]
