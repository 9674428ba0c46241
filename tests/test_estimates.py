"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from garimpo import specifications
from garimpo.plans.market import estimates
from tests.support.compare import query


@pytest.fixture(params=["large_registry", "awkward_registry", "empty_registry"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_partners(spark, folder):
    _, exact = query(
        folder,
        f"""SELECT IF(grouping(uf) = 1, 'country', 'state'), coalesce(uf, ''),
                   count(DISTINCT (masked_number, name))
            FROM ({specifications.sql("person_seats")}) JOIN estabelecimento USING (cnpj_basico)
            WHERE situacao_cadastral = '02' AND uf IS NOT NULL
            GROUP BY ROLLUP (uf)""",
    )

    actual = estimates.approx_distinct_partners(spark, folder).collect()

    expected = pytest.approx({row[:2]: row[2] for row in exact}, rel=0.025, abs=1)
    assert {row[:2]: row.persons for row in actual} == expected


def test_capital_quantiles(spark, folder):
    _, exact = query(
        folder,
        f"""WITH raw_rows AS (SELECT DISTINCT * FROM empresas)
            SELECT natureza_juridica, list(capital_social ORDER BY capital_social)
            FROM ({specifications.sql("cleaned_companies")})
            WHERE capital_social > 0 GROUP BY 1""",
    )

    actual = {
        row[0]: row
        for row in estimates.approx_capital_quantiles(spark, folder).collect()
    }

    assert actual.keys() == dict(exact).keys()
    for legal_form, capitals in exact:
        assert actual[legal_form].companies == len(capitals)
        for column, probability in estimates.CAPITAL_QUANTILES.items():
            estimate = actual[legal_form][column]
            assert estimate in capitals
            assert (
                bisect_left(capitals, estimate)
                <= (probability + 0.001) * len(capitals) + 1
            )
            assert (
                bisect_right(capitals, estimate)
                >= (probability - 0.001) * len(capitals) - 1
            )


def test_frequent_emails(spark, folder):
    _, counts = query(
        folder,
        """SELECT lower(trim(correio_eletronico, ' ')) AS email, count(*) FROM estabelecimento
           WHERE regexp_full_match(email, '[^@]+@[^@]+') GROUP BY 1""",
    )
    threshold = max(2, sum(count for _, count in counts) / 1_000)

    actual = estimates.approx_frequent_emails(spark, folder).collect()

    assert dict(actual) == {
        email: count for email, count in counts if count >= threshold
    }
