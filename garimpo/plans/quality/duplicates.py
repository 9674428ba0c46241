"""Detect likely duplicate company registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garimpo.functions.text import normalize_name
from garimpo.operators.similarity import find_similar_pairs
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike


def similar_company_names(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find pairs of extracted companies in the same municipality with near-duplicate legal names.

    ``similarity`` is the fraction of character trigrams shared by the full names, after normalizing
    case and whitespace.
    """
    extracted = Funnel(spark, data_dir, rules).extracted
    normalized = extracted.withColumn("name", normalize_name("razao_social"))
    pairs = find_similar_pairs(normalized, "municipio", "cnpj_basico", threshold)
    return pairs.withColumnsRenamed({"key_a": "cnpj_a", "key_b": "cnpj_b"})
