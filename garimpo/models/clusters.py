"""Cluster leads into profiles, as a finer-grained alternative to the two segments."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.profile import (
    PROFILE_FEATURES,
    PROFILE_INPUTS,
    build_profile_features,
)
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.session import run_concurrently
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import materialize, materialize_with_metric

# Much smaller than a cluster's width, so that training on grid cells gives the same centroids.
_GRID_CELL_SIZE = 0.02
# K-means can converge to a poor local optimum, so keep the best of several random initializations.
_NUM_INITIALIZATIONS = 3


def company_clusters(
    spark: SparkSession,
    data_dir: PathLike,
    rules: Rules = DEFAULT_RULES,
    clusters: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster leads by log-transformed capital, age and partner count.

    Leads are first aggregated into a fine grid, and k-means runs on the cells weighted by lead count.
    The number of cells is bounded by the occupied feature space rather than the number of leads.
    """
    leads = (
        Funnel(spark, data_dir, rules)
        .leads(*PROFILE_INPUTS)
        .withColumns(build_profile_features())
    )
    lead_features = materialize(leads.select("cnpj_basico", *PROFILE_FEATURES))
    cells, cell_count = materialize_with_metric(
        materialize,
        lead_features.groupBy(
            *(
                F.expr(f"floor({feature} / {_GRID_CELL_SIZE}D)")
                for feature in PROFILE_FEATURES
            )
        )
        .agg(
            F.expr("count(*) AS leads"),
            *(F.avg(feature).alias(feature) for feature in PROFILE_FEATURES),
        )
        .select("leads", *PROFILE_FEATURES),
    )
    if cell_count < 2:
        return lead_features.withColumn("cluster_id", F.lit(0))

    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="features")
    training_data = assembler.transform(cells)
    k_means = partial(
        KMeans, k=clusters, weightCol="leads", predictionCol="cluster_id", tol=0.01
    )
    estimators = (
        k_means(seed=_NUM_INITIALIZATIONS * seed + i)
        for i in range(_NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, training_data) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(lead_features)).drop("features")
