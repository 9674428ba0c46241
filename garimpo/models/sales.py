"""Models trained on sales outcomes to predict conversion and contract value."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.errors import MissingInputError
from garimpo.functions.dates import utc_midnight_literal
from garimpo.functions.scoring import score_criteria
from garimpo.functions.sql import create_literal_df, exprs
from garimpo.models.features import (
    NEUTRAL_INPUTS,
    positive_class_probability,
    build_company_features,
    fit,
)
from garimpo.operators import contacts
from garimpo.operators.keyed import join_aggregate
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import Location, PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import (
    materialize,
    materialize_with_metric,
    resolve_output_folder,
)

CONVERSION_MODEL = "modelo_conversao"

# Train/test cutoff: contacts before this date are used for training, the rest only for testing.
TRAINING_END = date(2026, 10, 1)

_REGISTRY_INPUTS = (*NEUTRAL_INPUTS, "porte_empresa", "is_active")


def fit_score_weights(
    spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each score criterion's fitted conversion log-odds weight and its configured points.

    The model is a ridge logistic regression without an intercept, fitted on companies with a known
    contact outcome. Five binary features have only 32 combinations, so a single aggregation yields
    the sufficient statistics.
    """
    funnel = Funnel(spark, data_dir, rules)
    criteria = score_criteria(rules)
    pattern_counts = (
        funnel.best_rows(
            "situacao_cadastral", "secao_cnae", "anos_operacao", "qtd_socios"
        )
        .join(contacts.get_contact_outcomes(funnel.registry.contacts), "cnpj_basico")
        .groupBy(
            *exprs(
                *(
                    f"IF({predicate}, 1, 0) AS {name}"
                    for name, predicate in criteria.items()
                )
            )
        )
        .agg(*exprs("count(*)", "count_if(won)"))
    )
    stats = np.array(pattern_counts.collect(), dtype=float).reshape(
        -1, len(criteria) + 2
    )
    features = stats[:, :-2]
    company_counts = stats[:, -2]
    conversion_counts = stats[:, -1]
    points = asdict(rules.weights)
    coefficients = _fit_ridge_logistic(features, company_counts, conversion_counts)
    estimates = zip(criteria, company_counts @ features, coefficients, strict=True)
    return create_literal_df(
        spark,
        ["criterion", "points", "examples", "coefficient"],
        [
            (name, points[name], int(count), float(weight))
            for name, count, weight in estimates
        ],
    ).withColumn("examples", F.expr("bigint(examples)"))


def conversion_model(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train a model of a contact's conversion probability on its channel and registry features.

    Returns the contacts with a known outcome from ``training_end`` on, with their actual outcome
    and predicted probability. The model is saved under ``out_dir`` for ``conversion_chances``.
    """
    registry = Registry(spark, data_dir)
    outcomes = registry.contacts.where(
        "convertido IS NOT NULL AND contatado_em IS NOT NULL"
    )
    outcomes = contacts.deduplicate_contacts(
        outcomes, "convertido", "contatado_em", "canal"
    ).selectExpr(
        "contato_id",
        "cnpj_basico",
        "convertido",
        "lower(trim(canal)) AS channel",
        f"IF(contatado_em < {utc_midnight_literal(training_end)}, double(convertido), NULL) AS label",
    )
    dataset, label_count = materialize_with_metric(
        materialize,
        join_aggregate(
            outcomes, build_company_features(registry, rules), "cnpj_basico", "inner"
        ),
        "count(label)",
    )
    test_df = dataset.where("label IS NULL")
    output_columns = ["contato_id", "cnpj_basico", "convertido"]
    if not label_count:
        return test_df.select(*output_columns, F.lit(0.5).alias("probability"))

    classifier = LogisticRegression(family="binomial", regParam=0.005, tol=1e-4)
    model = fit(
        classifier, dataset.where("label IS NOT NULL"), [*_REGISTRY_INPUTS, "channel"]
    )
    model_location = resolve_output_folder(spark, out_dir, "model") / CONVERSION_MODEL
    model.write().overwrite().save(model_location.claim().path)
    return model.transform(test_df).select(
        *output_columns, positive_class_probability().alias("probability")
    )


def conversion_chances(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    channel: str = "telefone",
) -> DataFrame:
    """Predict each company's conversion probability via ``channel`` with the model in ``out_dir``."""
    model_location = Location(spark, out_dir) / CONVERSION_MODEL
    if not model_location.exists():
        raise MissingInputError(f"No conversion model is stored at {model_location}")
    model = PipelineModel.load(model_location.path)
    companies = build_company_features(Registry(spark, data_dir), rules)
    predictions = model.transform(companies.withColumn("channel", F.lit(channel)))
    return predictions.select(
        "cnpj_basico", positive_class_probability().alias("probability")
    )


def contract_value_model(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Predict each lead's monthly fee from the contracts signed before ``training_end``.

    Fees scale multiplicatively, so the regression target is log-transformed. Predictions are
    clipped to the range of the training fees, and are null only if there is no training data.
    """
    funnel = Funnel(spark, data_dir, rules)
    converted_contacts = funnel.registry.contacts.where(
        f"convertido AND ticket_mensal > 0 AND contatado_em < {utc_midnight_literal(training_end)}"
    )
    log_fees = contacts.deduplicate_contacts(
        converted_contacts, "ticket_mensal"
    ).selectExpr("cnpj_basico", "ln(ticket_mensal) AS label")
    leads = funnel.leads().select("cnpj_basico", "segmento")
    fees_and_leads = log_fees.unionByName(leads, allowMissingColumns=True)
    dataset, label_range = materialize_with_metric(
        materialize,
        join_aggregate(
            fees_and_leads,
            build_company_features(funnel.registry, rules),
            "cnpj_basico",
            "inner",
        ),
        "array(min(label), max(label))",
    )
    min_label, max_label = label_range
    leads = dataset.where("label IS NULL")
    if min_label == max_label:
        predictions = leads.withColumn("prediction", F.lit(min_label).cast("double"))
    else:
        regressor = LinearRegression(regParam=0.01, solver="l-bfgs", tol=1e-4)
        model = fit(regressor, dataset.where("label IS NOT NULL"), _REGISTRY_INPUTS)
        predictions = model.transform(leads)
    clipped = F.greatest(F.lit(min_label), F.least(F.lit(max_label), "prediction"))
    return predictions.select(
        "cnpj_basico", "segmento", F.exp(clipped).alias("predicted_ticket")
    )


def _fit_ridge_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimise the summed log loss plus half the squared L2 norm, using damped Newton steps."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (trials * probs - successes) + weights
        hessian = features.T * (trials * probs * (1 - probs)) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) >= compute_loss(weights):
            if np.abs(step).max() < 1e-9:
                return weights
            step /= 2
        weights -= step
