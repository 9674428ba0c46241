"""Score prepared companies and deduplicate them to one row per company."""

from __future__ import annotations

from pyspark.sql import DataFrame

from garimpo.functions import scoring
from garimpo.operators.cleaning import prepare
from garimpo.operators.keyed import first_per_key
from garimpo.rules import Rules

# The raw ID from the registry. Different raw IDs can normalize to the same ``cnpj_completo``.
SOURCE_ID = "cnpj_original"


def with_source_id(extracted: DataFrame) -> DataFrame:
    """Copy ``cnpj`` before cleaning overwrites it, for use as a deduplication tiebreaker."""
    return extracted.selectExpr("*", f"cnpj AS {SOURCE_ID}")


def score(prepared: DataFrame, rules: Rules) -> DataFrame:
    """Filter out the ``Inativa`` segment and add the score with its label, sort key and band."""
    return with_score(prepared.where(scoring.IN_ACTIVE_SEGMENT), rules)


def prepare_and_score(
    extracted: DataFrame, rules: Rules, age_on: str | None = None
) -> DataFrame:
    """Compute the equivalent of ``score(prepare(...))`` in a single query plan.

    Inactive rows are filtered by status, because a predicate on the segment would be pushed down
    below the parsing expressions and evaluate them again.
    """
    active = extracted.where(scoring.has_active_status(rules))
    return with_score(prepare(active, rules, age_on), rules)


def with_score(prepared: DataFrame, rules: Rules) -> DataFrame:
    """Add ``score``, ``score_label``, ``score_ordem`` and ``faixa_score`` to every row."""
    return prepared.withColumn("score", scoring.propensity_score(rules)).withColumns(
        {
            "score_label": scoring.score_label(),
            "score_ordem": scoring.score_order(),
            "faixa_score": scoring.score_band(),
        }
    )


def with_value(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``ltv_estimado``, the estimated customer lifetime value (LTV) for the row's segment."""
    return df.withColumn("ltv_estimado", scoring.customer_value(rules))


def select_lead_columns(scored: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus those required for deduplication and LTV estimation.

    Deduplication shuffles each row as a single struct, which prevents column pruning.
    """
    required_cols = (
        "cnpj_basico",
        "cnpj_completo",
        SOURCE_ID,
        "segmento",
        "score",
        *columns,
    )
    return scored.selectExpr(*dict.fromkeys(required_cols))


def best_rows(scored: DataFrame) -> DataFrame:
    """Return the highest-scoring row per company, breaking ties by the smallest ID."""
    id_cols = [name for name in ("cnpj_completo", SOURCE_ID) if name in scored.columns]
    return first_per_key(scored, ["cnpj_basico"], ["-score", *id_cols]).drop(SOURCE_ID)


def select_qualified_leads(scored: DataFrame, rules: Rules) -> DataFrame:
    """Return the best row and estimated LTV of each company that meets the lead score threshold."""
    return with_value(best_rows(scored.where(f"score >= {rules.lead_cut:d}")), rules)
