"""Jobs that compute individual monthly outputs directly from the registry.

Each job overwrites its CSV output under ``out_dir`` and returns the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garimpo.operators import cleaning, sizing
from garimpo.operators.leads import SOURCE_ID, select_qualified_leads
from garimpo.operators.ordering import shuffle_before_sort
from garimpo.plans.funnel import Funnel
from garimpo.plans.monthly import outputs, stages
from garimpo.plans.monthly.outputs import Output, RunFolder
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import checkpoint


def extract_region(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Extract the region's active head offices from the national registry.

    Each row is enriched with company attributes, the partner count and the municipality name.
    Values are copied unchanged. The region is defined by ``municipios_dim``.
    """
    extracted = Funnel(spark, data_dir, rules).extracted
    return RunFolder(spark, out_dir).replace(outputs.EXTRACT, extracted)


def sector_counts(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the extracted companies per municipality and sector, as input to all rankings."""
    counts = Funnel(spark, data_dir, rules).sector_counts
    return RunFolder(spark, out_dir).replace(outputs.SECTOR_COUNTS, counts)


def prepare_companies(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the extract, cast its columns and derive each company's age, segment and sector."""
    run = RunFolder(spark, out_dir)
    stages.write_prepared(Funnel(spark, data_dir, rules).extracted, run, rules)
    return run.read(outputs.SEGMENTED).drop(SOURCE_ID)


def prepare_registry_dump(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean a raw registry dump like the extract, including inactive companies and branches."""
    prepared = cleaning.prepare(Registry(spark, data_dir).dump, rules)
    output = Output("processed", "cadastro_segmentado", prepared.schema)
    return RunFolder(spark, out_dir).replace(output, prepared)


def clean_sector_counts(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Cast the statistics office's sector counts to numbers and drop the total rows."""
    counts = cleaning.clean_counts(Registry(spark, data_dir).official_counts)
    output = Output("processed", "setores_oficiais", counts.schema)
    return RunFolder(spark, out_dir).replace(output, counts)


def score_companies(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute a propensity score, label and band for every active company in the region.

    Points are awarded for active status, a target sector, age, multiple partners and the High
    Ticket segment.
    """
    scored = Funnel(spark, data_dir, rules).scored
    return RunFolder(spark, out_dir).replace(outputs.SCORES, scored)


def qualified_leads(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List the top-scoring row and estimated value of each company that meets the lead cutoff."""
    lead_list = select_qualified_leads(Funnel(spark, data_dir, rules).scored, rules)
    return stages.store_leads(shuffle_before_sort(lead_list), RunFolder(spark, out_dir))


def tam_by_municipality(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the total addressable market (TAM) per municipality and segment.

    Returns the company count, mean score, Hot Lead count and the value of all companies and of the
    Hot Leads. ``posicao`` orders municipalities by descending company count.
    """
    market = sizing.compute_market_by_municipality(
        Funnel(spark, data_dir, rules).scored, rules
    )
    return _write_ranked_summary(market, outputs.MARKET, out_dir)


def sector_ranking(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank all (municipality, sector) pairs by company count."""
    ranking = sizing.rank_sectors(Funnel(spark, data_dir, rules).sector_counts)
    return _write_ranked_summary(ranking, outputs.RANKING, out_dir)


def _write_ranked_summary(
    ranked: DataFrame, output: Output, out_dir: PathLike | None
) -> DataFrame:
    """Write a ranked summary and return it with its ``posicao`` column.

    The file omits ``posicao``, so the summary is checkpointed to avoid computing it twice.
    """
    ranked = checkpoint(ranked)
    stages.store_ranked(
        ranked.coalesce(1), output, RunFolder(ranked.sparkSession, out_dir)
    )
    return ranked
