"""Company features for linear models, derived from the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.profile import build_profile_features
from garimpo.functions.sql import exprs
from garimpo.operators.cleaning import classify
from garimpo.operators.extraction import IS_ACTIVE, IS_HEAD_OFFICE
from garimpo.operators.partners import IS_COMPANY_PARTNER
from garimpo.rules import Rules
from garimpo.sources.registry import Registry

# SQL predicate for the 20% of companies held out from training for model evaluation.
IS_HOLDOUT = "right(cnpj_basico, 1) IN ('0', '1')"

# Features that do not leak a company's status or size class. String columns are categorical.
NEUTRAL_INPUTS = (
    "natureza_juridica",
    "secao_cnae",
    "uf",
    "has_capital",
    "capital_scale",
    "is_established",
    "age_scale",
    "partners_log",
    "has_partners",
    "has_corporate_owner",
    "offices_log",
)

# Enough hash buckets that a few hundred categories rarely collide, while keeping the model small.
_NUM_HASH_FEATURES = 2**13

# Typical log capital and log age. Centring on these makes zero a neutral fill for missing values.
_TYPICAL_CAPITAL_LOG = 4.5
_TYPICAL_AGE_LOG = 3


def build_company_features(registry: Registry, rules: Rules) -> DataFrame:
    """Return one row per company with ``NEUTRAL_INPUTS``, ``porte_empresa`` and ``is_active``.

    Economic activity, state and age come from the head office, falling back to the first branch.
    Numeric features are never null.
    """
    main_office_sql = f"""min(struct(
        ({IS_HEAD_OFFICE}) IS NOT TRUE AS is_branch, cnpj, data_inicio_atividades, cnae_fiscal, uf
    )) AS main_office"""
    office_stats = registry.establishments.groupBy("cnpj_basico").agg(
        *exprs(
            main_office_sql, f"bool_or({IS_ACTIVE}) AS is_active", "count(*) AS offices"
        )
    )
    partner_stats = registry.partners.groupBy("cnpj_basico").agg(
        *exprs(
            "count(*) AS qtd_socios",
            f"bool_or({IS_COMPANY_PARTNER}) AS has_corporate_owner",
        )
    )
    companies = (
        registry.companies.drop("razao_social", "qualificacao_responsavel")
        .distinct()
        .join(office_stats, "cnpj_basico", "left")
        .join(partner_stats, "cnpj_basico", "left")
        .selectExpr("* EXCEPT (main_office)", "main_office.*")
    )
    return (
        classify(companies, rules)
        .withColumns(build_profile_features())
        .selectExpr(
            "*",
            "capital_social > 0 AS has_capital",
            f"IF(capital_social > 0, least(capital_log, 12) - {_TYPICAL_CAPITAL_LOG}, 0)"
            " AS capital_scale",
            f"anos_operacao >= {rules.min_years} AS is_established",
            f"IF(anos_operacao IS NULL, 0, age_log - {_TYPICAL_AGE_LOG}) AS age_scale",
            f"qtd_socios >= {rules.min_partners} AS has_partners",
            "log2(coalesce(offices, 1)) AS offices_log",
        )
        .selectExpr("cnpj_basico", "porte_empresa", "is_active", *NEUTRAL_INPUTS)
    )


def fit(
    estimator: Estimator, training_data: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a pipeline that hashes the raw ``feature_cols`` and predicts ``label``.

    Feature hashing avoids an extra pass to index the categories and handles unseen ones.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return Pipeline(stages=[hasher, estimator]).fit(training_data)


def positive_class_probability() -> Column:
    """Return the predicted probability of label 1 from a binary classifier's output."""
    return F.get(vector_to_array("probability"), 1)
