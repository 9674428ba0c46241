"""Edge-case tests for the row-level rules. The malformed values are synthetic."""

from __future__ import annotations

import itertools
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from garimpo.functions import dates, parsing, scoring, sectors, text
from garimpo.functions.sql import create_literal_df
from garimpo.rules import DEFAULT_RULES, ScoreWeights
from tests.support.tables import instant


def evaluate(spark, expression, inputs, column="value") -> dict:
    df = create_literal_df(spark, [column], [[value] for value in inputs])
    return dict(df.select(column, expression).collect())


def assert_evaluates_to(spark, expression, expected: dict, column="value") -> None:
    assert evaluate(spark, expression, expected, column) == expected


def test_string_literals_preserve_special_characters(spark):
    values = [
        "d'água",
        "a\\b",
        "\\u0041",
        "${spark.master}",
        "\n\x00",
        "' OR 1=1 --",
        "{x}",
        "😀",
    ]
    assert_evaluates_to(spark, F.col("value"), {value: value for value in values})


def test_padded_id_drops_decimal_suffix_and_pads_without_truncating(spark):
    expected = {
        "191": "00000000000191",
        "191.0": "00000000000191",
        "123456789012345": "123456789012345",
        "12.345.678/0001-95": "00000000000012",
        "": "00000000000000",
        None: None,
    }
    assert_evaluates_to(spark, parsing.padded_id("value", 14), expected)


def test_compact_date_requires_eight_digits_and_valid_calendar_date(spark):
    valid = {"20200229": date(2020, 2, 29), "00010101": date.min, "99991231": date.max}
    invalid = [
        "20210229",
        "00000101",
        "2020-01-01",
        "2020011",
        "20200101\n",
        "20201301",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, parsing.parse_compact_date("value"), valid | dict.fromkeys(invalid)
    )


def test_money_rounds_half_to_even_and_defaults_invalid_values_to_zero(spark):
    valid = {
        "1000,50": 1000.5,
        "0,125": 0.12,
        "0,375": 0.38,
        "2.675": 2.68,
        "\t1e3 ": 1000.0,
    }
    valid |= {"-100,00": -100.0, "+,5": 0.5, "7.": 7.0, "1e300": 1e300, "1e-999": 0.0}
    invalid = [
        "1.234,56",
        "nan",
        "inf",
        "1e999",
        "-1e999",
        "5d",
        "0x1p3",
        ".",
        "1 0",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, parsing.money("value"), valid | dict.fromkeys(invalid, 0.0)
    )


def test_numeric_code_normalizes_to_integer_string(spark):
    valid = {"05": "5", "5.0": "5", " 5.00\v": "5", "000": "0", "9" * 18: "9" * 18}
    invalid = ["5.5", "+5", "abc", "9" * 19, "٥", "", None]
    assert_evaluates_to(
        spark, parsing.numeric_code("value"), valid | dict.fromkeys(invalid, "")
    )


def test_whole_number_accepts_sign_only_when_signed(spark):
    assert_evaluates_to(
        spark, parsing.whole_number("value"), {"013": 13, "-4": None, "0000-0000": None}
    )
    signed = {"-4": -4, "+3.0": 3, "-": None}
    assert_evaluates_to(spark, parsing.whole_number("value", signed=True), signed)


def test_utc_date_uses_utc_day_boundaries(spark):
    timestamps = list(
        map(instant, ["2026-06-30 23:59:59.999999", "2026-07-01", "1969-12-31 23:00"])
    )
    df = spark.createDataFrame(
        [[timestamp] for timestamp in timestamps], "at timestamp"
    )
    actual = [row[0] for row in df.select(dates.utc_date("at")).collect()]
    assert actual == [timestamp.date() for timestamp in timestamps]


def test_month_starts_cross_year_boundary():
    assert dates.month_starts(date(2026, 12, 15), 2) == [
        date(2026, 12, 1),
        date(2027, 1, 1),
    ]


def test_names_and_emails_are_normalized(spark):
    assert_evaluates_to(
        spark,
        text.normalize_name("value"),
        {"  são   joão ": "SÃO JOÃO", "a\tb": "A\tB"},
    )
    assert_evaluates_to(
        spark,
        text.normalize_person_name("value"),
        {" João  d'Á. ": "JOAO D A", " . ": None},
    )
    emails = {
        " É@X.example ": "é@x.example",
        "a@@b": None,
        " @b": None,
        "a@ ": None,
        None: None,
    }
    assert_evaluates_to(spark, text.normalize_email("value"), emails)


def test_section_letter_is_derived_from_first_two_characters(spark):
    sections = {
        "4711301": "G",
        "0111301": "A",
        "111301": "C",
        "9700500": "T",
        "99": "U",
    }
    unmapped = dict.fromkeys(["0400000", " 4711301", "4", "1x", None])
    assert_evaluates_to(spark, sectors.section_letter("value"), sections | unmapped)


def test_ranking_labels_differ_from_sector_names(spark):
    labels = {
        "6911701": "Atividades Profissionais",
        "8511200": "Educação",
        "9700500": "Outros",
    }
    assert_evaluates_to(
        spark, sectors.ranking_label("value"), labels | {None: "Outros"}
    )
    names = {"M": "Atividades Profissionais e Técnicas", "P": "Outros", None: "Outros"}
    assert_evaluates_to(
        spark, sectors.sector_name("value", DEFAULT_RULES.sections_of_interest), names
    )


def test_activity_lists_keep_distinct_seven_digit_codes(spark):
    expected = {
        "2222222, 1111111 ,2222222,,123,12345678,\t3333333": ["1111111", "2222222"],
        None: [],
    }
    assert_evaluates_to(spark, sectors.activity_codes("value"), expected)


def test_segment_boundary_cases(spark):
    cases = [
        ("02", "2062", "1", 500_000.0, "High Ticket"),
        ("02", "2062", "1", 499_999.99, "Low Ticket"),
        ("02", "2135", "1", 9_000_000.0, "Low Ticket"),
        (" ativa\t", "", "5", 0.0, "High Ticket"),
        ("08", "2062", "5", 9_000_000.0, "Inativa"),
        (None, "2062", "5", 0.0, "Inativa"),
    ]
    columns = [
        "situacao_cadastral",
        "natureza_juridica",
        "porte_empresa",
        "capital_social",
        "want",
    ]
    actual = (
        create_literal_df(spark, columns, cases)
        .select(scoring.segment(DEFAULT_RULES))
        .collect()
    )
    assert [row[0] for row in actual] == [case[-1] for case in cases]


@pytest.mark.parametrize("points", [(30, 25, 20, 15, 10), (1, 2, 4, 8, 16)])
def test_score_sums_weights_for_every_combination_of_criteria(spark, points):
    fail_pass_values = {
        "situacao_cadastral": ("ativa", " 02"),
        "secao_cnae": ("P", "G"),
        "anos_operacao": (729 / 365, 2.0),
        "qtd_socios": (None, 2),
        "segmento": ("Low Ticket", "High Ticket"),
    }
    rows = itertools.product(*fail_pass_values.values())
    score = scoring.propensity_score(
        replace(DEFAULT_RULES, weights=ScoreWeights(*points))
    )
    actual = (
        create_literal_df(spark, list(fail_pass_values), rows).select(score).collect()
    )
    expected = [
        sum(earned) for earned in itertools.product(*((0, weight) for weight in points))
    ]
    assert [row[0] for row in actual] == expected


def test_score_labels_and_bands_have_inclusive_upper_bounds(spark):
    labels = {
        0: "Frio",
        30: "Frio",
        31: "Morno",
        60: "Morno",
        61: "Quente",
        80: "Quente",
    }
    labels |= {81: "Hot Lead", 100: "Hot Lead", -1: None, 101: None}
    assert_evaluates_to(spark, scoring.score_label(), labels, "score")
    assert_evaluates_to(
        spark, scoring.score_order(), {30: 1, 60: 2, 80: 3, 81: 4, 101: None}, "score"
    )
    bands = {
        0: "00-10",
        10: "00-10",
        11: "11-20",
        90: "81-90",
        100: "91-100",
        101: None,
    }
    assert_evaluates_to(spark, scoring.score_band(), bands, "score")
