"""Expressions for the segment, propensity score and lifetime value of a cleaned company row."""

from __future__ import annotations

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.functions.parsing import ASCII_SPACE
from garimpo.functions.sql import Value, literal, map_values, is_in
from garimpo.rules import HIGH_TICKET, INACTIVE, LOW_TICKET, Rules


class ScoreRange(NamedTuple):
    """A named score range with inclusive bounds."""

    name: str
    lowest: int
    highest: int


# Lead score labels, ordered from cold to hot.
SCORE_LABELS = (
    ScoreRange("Frio", 0, 30),
    ScoreRange("Morno", 31, 60),
    ScoreRange("Quente", 61, 80),
    ScoreRange("Hot Lead", 81, 100),
)
HOT_LEAD = SCORE_LABELS[-1]
MAX_SCORE = HOT_LEAD.highest

# Ten-point bands for the dashboard histogram. The first also includes a score of 0.
SCORE_BANDS = (
    ScoreRange("00-10", 0, 10),
    *(
        ScoreRange(f"{upper - 9}-{upper}", upper - 9, upper)
        for upper in range(20, MAX_SCORE + 1, 10)
    ),
)

# SQL predicates on segmented or scored rows.
IS_HOT = f"score >= {HOT_LEAD.lowest}"
IS_HIGH_TICKET = f"segmento = {literal(HIGH_TICKET)}"
IN_ACTIVE_SEGMENT = f"segmento IS DISTINCT FROM {literal(INACTIVE)}"


def has_active_status(rules: Rules) -> str:
    """Return a SQL predicate for an active status, ignoring case and padding. It is never null."""
    status = f"btrim(situacao_cadastral, {ASCII_SPACE})"
    # Nearly all active rows match exactly, which short-circuits the case conversion.
    exact_match = is_in("situacao_cadastral", rules.active_statuses)
    normalized_match = is_in(f"upper({status})", rules.active_statuses)
    return f"coalesce({exact_match} OR {normalized_match}, false)"


def high_ticket_by_size(rules: Rules) -> str:
    """Return a SQL predicate for companies that are High Ticket by size class alone."""
    return is_in("porte_empresa", rules.high_ticket_sizes)


def high_ticket_by_capital(rules: Rules) -> str:
    """Return a SQL predicate for companies that are High Ticket by legal form and capital."""
    has_eligible_form = is_in("natureza_juridica", rules.high_ticket_forms)
    return f"({has_eligible_form} AND capital_social >= {literal(rules.high_ticket_capital)})"


def segment(rules: Rules) -> Column:
    """Return the first matching segment: ``Inativa``, ``High Ticket`` or ``Low Ticket``."""
    return F.expr(f"""
        CASE WHEN NOT {has_active_status(rules)} THEN {literal(INACTIVE)}
             WHEN {high_ticket_by_size(rules)} OR {high_ticket_by_capital(rules)}
                 THEN {literal(HIGH_TICKET)}
             ELSE {literal(LOW_TICKET)} END""")


def score_criteria(rules: Rules) -> dict[str, str]:
    """Return the SQL predicate for each ``ScoreWeights`` field. A null result scores no points."""
    return {
        # Unlike segmentation, scoring is case-sensitive: only an uppercase status gets points.
        "active": is_in(
            f"btrim(situacao_cadastral, {ASCII_SPACE})", rules.active_statuses
        ),
        "sector": is_in("secao_cnae", rules.sections_of_interest),
        "age": f"anos_operacao >= {literal(rules.min_years)}",
        "partners": f"qtd_socios >= {literal(rules.min_partners)}",
        "high_ticket": IS_HIGH_TICKET,
    }


def propensity_score(rules: Rules) -> Column:
    """Sum the weights of all criteria that the row meets."""
    weights = asdict(rules.weights)
    terms = [
        f"IF({predicate}, {literal(weights[criterion])}, 0)"
        for criterion, predicate in score_criteria(rules).items()
    ]
    return F.expr(" + ".join(terms))


def score_label() -> Column:
    """Return the label for ``score``, or null outside 0 to 100."""
    return _map_score_ranges({label: label.name for label in SCORE_LABELS})


def score_order() -> Column:
    """Return the sort key of the ``score`` label, starting at 1 for the lowest range."""
    return _map_score_ranges(
        {label: order for order, label in enumerate(SCORE_LABELS, start=1)}
    )


def score_band() -> Column:
    """Return the ten-point band containing ``score``, or null outside 0 to 100."""
    return _map_score_ranges({band: band.name for band in SCORE_BANDS})


def customer_value(rules: Rules) -> Column:
    """Return the estimated lifetime value of the row's segment, or 0 if none is configured."""
    return F.expr(f"bigint({map_values('segmento', rules.segment_values, 0)})")


def _map_score_ranges(value_by_range: dict[ScoreRange, Value]) -> Column:
    branches = " ".join(
        f"WHEN score >= {bounds.lowest} AND score <= {bounds.highest} THEN {literal(value)}"
        for bounds, value in value_by_range.items()
    )
    return F.expr(f"CASE {branches} END")
