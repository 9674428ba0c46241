"""Numeric features for distance-based comparison of companies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log transforms put the features on comparable scales. Null or negative inputs are treated as 0.
_FEATURE_EXPRESSIONS = {
    "capital_log": "log10(1 + greatest(capital_social, 0))",
    "age_log": "log2(1 + greatest(anos_operacao, 0))",
    "partners_log": "log2(1 + greatest(qtd_socios, 0))",
}
PROFILE_FEATURES = tuple(_FEATURE_EXPRESSIONS)
PROFILE_INPUTS = ("capital_social", "anos_operacao", "qtd_socios")


def build_profile_features() -> dict[str, Column]:
    """Return the capital, age and partner count features, keyed by feature name."""
    return {
        name: F.expr(expression) for name, expression in _FEATURE_EXPRESSIONS.items()
    }
