"""Publish tables to the two stores that dashboards read."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from garimpo.functions.sql import literal
from garimpo.operators import sizing
from garimpo.plans.funnel import Funnel
from garimpo.plans.monthly import outputs, stages
from garimpo.plans.monthly.outputs import RunFolder
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.session import run_concurrently
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import staged
from garimpo.sources.store import TableStore

# The extract columns required to compute market size and sector ranking.
_AGGREGATE_INPUT_COLUMNS = """
    cnpj_basico cnpj cnae_fiscal_principal situacao_cadastral data_inicio_atividade
    natureza_juridica porte_empresa capital_social qtd_socios municipio_nome""".split()


def publish_marts(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the four dashboard tables, and return the published score detail.

    The registry is read once, so leads, market size, sector ranking and score detail all describe
    the same snapshot.
    """
    funnel = Funnel(spark, data_dir, rules)
    with staged(funnel.extracted) as extracted:
        sectors = sizing.count_sectors(extracted, rules)
        store = stages.publish(
            funnel.score(extracted), sectors, RunFolder(spark, out_dir), rules
        )
    return store.read(outputs.SCORES.name)


def copy_aggregates(run: RunFolder) -> TableStore:
    """Load a run's market and ranking files into the aggregate store, which has no company rows."""
    tables = {
        output.name: run.read(output) for output in (outputs.MARKET, outputs.RANKING)
    }
    store = run.store(outputs.AGGREGATE_STORE)
    with store.commit() as commit:
        run_concurrently(
            run.spark, *(partial(commit.replace, *table) for table in tables.items())
        )
    return store


def publish_aggregates(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the small, widely shareable aggregate store, and return the union of its two tables.

    Writes the market and ranking files first. For a completed run, ``copy_aggregates`` is enough.
    """
    funnel = Funnel(spark, data_dir, rules)
    run = RunFolder(spark, out_dir)
    with staged(funnel.extracted.select(_AGGREGATE_INPUT_COLUMNS)) as extracted:
        market = sizing.compute_market_by_municipality(funnel.score(extracted), rules)
        ranking = sizing.rank_sectors(sizing.count_sectors(extracted, rules))
        run_concurrently(
            spark,
            partial(stages.store_ranked, market, outputs.MARKET, run),
            partial(stages.store_ranked, ranking, outputs.RANKING, run),
        )
    store = copy_aggregates(run)

    def read_with_table_name(table_name: str, **column_renames: str) -> DataFrame:
        df = store.read(table_name).withColumnsRenamed(column_renames)
        return df.selectExpr(f"{literal(table_name)} AS tabela", "*")

    return read_with_table_name(outputs.MARKET.name, segmento="categoria").unionByName(
        read_with_table_name(
            outputs.RANKING.name, secao_nome="categoria", n_empresas="quantidade"
        ),
        allowMissingColumns=True,
    )
