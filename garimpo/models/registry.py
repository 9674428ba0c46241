"""Models trained on registry data to impute missing attributes and predict company closures.

Companies whose CNPJ root ends in 0 or 1 are held out of all training, so every result includes its
own test set.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.parsing import parse_compact_date
from garimpo.functions.sectors import section_letter
from garimpo.functions.sql import literal, format_literals, is_in
from garimpo.models.features import (
    IS_HOLDOUT,
    NEUTRAL_INPUTS,
    positive_class_probability,
    build_company_features,
    fit,
)
from garimpo.operators.extraction import IS_ACTIVE, IS_CLOSED, IS_HEAD_OFFICE
from garimpo.operators.keyed import join_aggregate
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import materialize, materialize_with_metric

# The size classes a company can declare: micro, small, medium or large.
DECLARED_SIZES = ("1", "3", "5")

# Pseudo-count that smooths each word's section distribution towards the class priors. Rare words,
# such as proper names, get little weight, while industry terms gain weight with their frequency.
_SMOOTHING_NAMES = 20


def closure_risk_model(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    observed_from: date = date(2024, 6, 1),
) -> DataFrame:
    """Train a closure classifier and score the head offices that were open on ``observed_from``.

    Features are computed as of that date and exclude the registration status, so ``risk`` can be
    used to down-rank prospects that are likely to close.
    """
    registry = Registry(spark, data_dir)
    start = literal(observed_from)
    head_offices = (
        registry.establishments.where(IS_HEAD_OFFICE)
        .withColumns(
            {
                "opened": parse_compact_date("data_inicio_atividades"),
                "status_since": parse_compact_date("data_situacao_cadastral"),
            }
        )
        .where(
            f"opened < {start} AND ({IS_ACTIVE} OR {IS_CLOSED} AND status_since >= {start})"
        )
        .selectExpr(
            "cnpj", "cnpj_basico", f"{IS_CLOSED} AS closed", f"{IS_HOLDOUT} AS held_out"
        )
        .distinct()
        .selectExpr("*", "IF(held_out, NULL, double(closed)) AS label")
    )
    features = build_company_features(
        registry, replace(rules, as_of=observed_from)
    ).drop("is_active")
    dataset, label_count = materialize_with_metric(
        materialize,
        join_aggregate(head_offices, features, "cnpj_basico", "inner"),
        "count(label)",
    )
    output_columns = ["cnpj", "closed", "held_out"]
    if not label_count:
        return dataset.select(*output_columns, F.lit(0.5).alias("risk"))
    classifier = LogisticRegression(family="binomial", regParam=0.002, tol=1e-4)
    model = fit(
        classifier, dataset.where("NOT held_out"), [*NEUTRAL_INPUTS, "porte_empresa"]
    )
    return model.transform(dataset).select(
        *output_columns, positive_class_probability().alias("risk")
    )


def size_class_model(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict every company's size class, since a missing one can hide a High Ticket company."""
    classes = f"array({format_literals(DECLARED_SIZES)})"
    companies = (
        build_company_features(Registry(spark, data_dir), rules)
        .selectExpr(
            "* EXCEPT (porte_empresa)",
            f"IF({is_in('porte_empresa', DECLARED_SIZES)}, porte_empresa, NULL) AS declared",
            f"{IS_HOLDOUT} AS held_out",
        )
        .selectExpr(
            "*",
            f"IF(held_out, NULL, array_position({classes}, declared) - 1D) AS label",
        )
    )
    companies, label_count = materialize_with_metric(
        materialize, companies, "count(label)"
    )
    if label_count:
        classifier = LogisticRegression(family="multinomial", regParam=0.0005, tol=1e-4)
        train_df = companies.where("label IS NOT NULL")
        predictions = fit(
            classifier, train_df, [*NEUTRAL_INPUTS, "is_active"]
        ).transform(companies)
    else:
        predictions = companies.withColumn("prediction", F.lit(0))
    return predictions.selectExpr(
        "cnpj_basico",
        "declared",
        "held_out",
        f"{classes}[int(prediction)] AS predicted",
    )


def sector_from_name(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Predict each head office's CNAE section from the words in its legal and trade names.

    This recovers the sector points of offices whose activity code is missing or invalid. The model
    is naive Bayes. Its word counts stay in a DataFrame that is joined to the tokenized names, so
    the vocabulary size is not capped.
    """
    registry = Registry(spark, data_dir)
    head_offices = (
        registry.establishments.where(IS_HEAD_OFFICE)
        .select("cnpj", "cnpj_basico", "nome_fantasia", "cnae_fiscal")
        .distinct()
    )
    legal_names = registry.companies.select("cnpj_basico", "razao_social").distinct()
    tokens_sql = r"regexp_extract_all(upper(concat_ws(' ', razao_social, nome_fantasia)), r'\pL+', 0)"
    dataset = materialize(
        join_aggregate(head_offices, legal_names, "cnpj_basico", "inner").select(
            "cnpj",
            section_letter("cnae_fiscal").alias("secao_cnae"),
            F.expr(f"{IS_HOLDOUT} AS held_out"),
            F.expr(f"array_distinct({tokens_sql}) AS words"),
        )
    )
    output_columns = ["cnpj", "secao_cnae", "held_out"]
    is_training_row = "NOT held_out AND secao_cnae IS NOT NULL"
    class_counts = dict(
        sorted(dataset.where(is_training_row).groupBy("secao_cnae").count().collect())
    )
    if not class_counts:
        return dataset.selectExpr(*output_columns, "string(NULL) AS predicted")

    priors = {
        section: count / sum(class_counts.values())
        for section, count in class_counts.items()
    }
    tokens = dataset.selectExpr(*output_columns, "explode_outer(words) AS word")
    evidence_sql = ", ".join(
        f"log1p(count_if(secao_cnae = {literal(section)}) / {literal(_SMOOTHING_NAMES * prior)})"
        for section, prior in priors.items()
    )
    model = (
        tokens.where(is_training_row)
        .groupBy("word")
        .agg(F.expr(f"array({evidence_sql}) AS evidence"))
    )
    scores_sql = ", ".join(
        f"struct(ln({literal(prior)}) + coalesce(sum(evidence[{i}]), 0), {literal(section)})"
        for i, (section, prior) in enumerate(priors.items())
    )
    predicted_section = F.expr(f"array_max(array({scores_sql})).col2 AS predicted")
    return (
        join_aggregate(tokens, model, "word")
        .groupBy(output_columns)
        .agg(predicted_section)
    )
