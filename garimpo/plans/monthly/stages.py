"""The five stages of the monthly refresh. Each can run on its own from saved upstream outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.errors import MissingInputError
from garimpo.operators import checks, cleaning, leads, sizing
from garimpo.plans.funnel import Funnel
from garimpo.plans.monthly import outputs
from garimpo.plans.monthly.outputs import Output, RunFolder
from garimpo.rules import Rules
from garimpo.session import run_concurrently
from garimpo.sources import schemas
from garimpo.sources.csv import read_text_table
from garimpo.sources.scratch import staged
from garimpo.sources.store import TableStore

log = logging.getLogger(__name__)

# Columns of the scored data used by the dashboard's filters and charts.
SCORE_DETAIL_COLUMNS = """
    cnpj_basico municipio_nome segmento score score_label score_ordem faixa_score setor_nome
    porte_empresa qtd_socios capital_social anos_operacao""".split()


class CleaningReport(NamedTuple):
    """Counts of the rows loaded, kept and discarded during cleaning."""

    loaded: int
    kept: int
    discarded: int


def extract(funnel: Funnel, run: RunFolder) -> None:
    """Write the regional extract of the registry."""
    run.replace(outputs.EXTRACT, funnel.extracted)


def count_sectors(funnel: Funnel, run: RunFolder) -> None:
    """Aggregate the saved extract into counts by municipality and sector."""
    run.replace(
        outputs.SECTOR_COUNTS, sizing.count_sectors(_read_extract(run), funnel.rules)
    )


def prepare(funnel: Funnel, run: RunFolder) -> CleaningReport:
    """Clean and segment the saved extract."""
    return write_prepared(_read_extract(run), run, funnel.rules)


def score(funnel: Funnel, run: RunFolder) -> None:
    """Score the prepared companies and overwrite the dashboard's files and tables."""
    prepared = run.handed_over(outputs.SEGMENTED) or run.read(outputs.SEGMENTED)
    if run.has(outputs.CLEAN_SECTORS):
        sectors = run.read(outputs.CLEAN_SECTORS)
    else:
        log.warning("No sector counts are stored, so the sector ranking will be empty")
        sectors = run.spark.createDataFrame([], outputs.RANKING.schema)
    with staged(leads.score(prepared, funnel.rules)) as scored:
        store = publish(scored, sectors, run, funnel.rules)
        market = sizing.rank_by_municipality_total(store.read(outputs.MARKET.name))
        run_concurrently(
            run.spark,
            partial(run.replace, outputs.SCORES, scored),
            partial(store_leads, store.read(outputs.LEADS.name), run),
            partial(store_ranked, market, outputs.MARKET, run),
            partial(store_ranked, sizing.rank_sectors(sectors), outputs.RANKING, run),
        )


def validate(funnel: Funnel, run: RunFolder) -> bool:
    """Run data quality checks on the saved outputs and return whether they all passed."""
    if missing := run.missing_outputs():
        raise MissingInputError(f"The run at {run.root} lacks {', '.join(missing)}")
    check_results = checks.check_run(
        run.read(outputs.SEGMENTED),
        # Use the file's own header so a missing column is reported instead of raising an error.
        read_text_table(run.export(outputs.LEADS).location),
        funnel.registry.expected_volumes,
        funnel.rules,
    )
    return write_validation_report(check_results, run)


def write_prepared(
    extracted: DataFrame, run: RunFolder, rules: Rules
) -> CleaningReport:
    """Write the prepared companies and, if sector counts exist, their cleaned version."""
    prepared = cleaning.prepare(leads.with_source_id(extracted), rules)
    audit = extracted.selectExpr(
        "count(*)", f"count_if({cleaning.is_eligible(extracted, rules)})"
    )
    _, (loaded_count, eligible_count) = run_concurrently(
        run.spark, partial(run.replace, outputs.SEGMENTED, prepared), audit.head
    )
    if run.has(outputs.SECTOR_COUNTS):
        counts = cleaning.clean_counts(run.read_as_text(outputs.SECTOR_COUNTS))
        run.replace(outputs.CLEAN_SECTORS, counts)

    report = CleaningReport(loaded_count, eligible_count, loaded_count - eligible_count)
    log.info("Cleaning loaded %d rows, kept %d and discarded %d", *report)
    return report


def store_leads(lead_list: DataFrame, run: RunFolder) -> DataFrame:
    """Write the lead list sorted by descending score and return the written rows."""
    # The CNPJ root is part of the sort key so that a frequent score can span many part files.
    sorted_leads = lead_list.orderBy(F.desc("score"), "cnpj_basico")
    return run.replace(outputs.LEADS, sorted_leads)


def store_ranked(ranked: DataFrame, output: Output, run: RunFolder) -> None:
    """Write a summary sorted by ``posicao``, omitting that column."""
    run.replace(output, ranked.orderBy("posicao"))


def write_validation_report(check_results: DataFrame, run: RunFolder) -> bool:
    """Write the validation report, log its warnings and return True if there are none."""
    report = run.replace(outputs.VALIDATION_REPORT, check_results)
    warning_count = 0
    for row in report.where(checks.IS_WARNING).toLocalIterator():
        log.warning("%s of %s is %s, expected %s to %s: %s", *row)
        warning_count += 1
    log.info(
        "Validation %s",
        f"raised {warning_count} warnings" if warning_count else "passed",
    )
    return not warning_count


def publish(
    scored: DataFrame, sectors: DataFrame, run: RunFolder, rules: Rules
) -> TableStore:
    """Overwrite the four dashboard tables atomically, so readers never see a mix of two runs."""
    tables = {
        outputs.LEADS.name: leads.select_qualified_leads(scored, rules),
        outputs.MARKET.name: sizing.compute_market_by_municipality(scored, rules).drop(
            "posicao"
        ),
        outputs.RANKING.name: sectors,
        outputs.SCORES.name: scored.selectExpr(*SCORE_DETAIL_COLUMNS),
    }
    store = run.store()
    with store.commit() as commit:
        run_concurrently(
            run.spark, *(partial(commit.replace, *table) for table in tables.items())
        )
    return store


def _read_extract(run: RunFolder) -> DataFrame:
    return run.handed_over(outputs.EXTRACT) or run.read_as_text(outputs.EXTRACT)


class Stage(NamedTuple):
    """A refresh stage with its output files (primary output first) and input tables."""

    name: str
    run: Callable[[Funnel, RunFolder], object]
    stores: tuple[Output, ...]
    reads: tuple[schemas.Table, ...] = ()
    publishes: bool = False


_SNAPSHOT_TABLES = (
    schemas.ESTABLISHMENTS,
    schemas.COMPANIES,
    schemas.PARTNERS,
    schemas.MUNICIPALITIES,
)

STAGES = (
    Stage("extract", extract, (outputs.EXTRACT,), reads=_SNAPSHOT_TABLES),
    Stage("sectors", count_sectors, (outputs.SECTOR_COUNTS,)),
    Stage("prepare", prepare, (outputs.SEGMENTED, outputs.CLEAN_SECTORS)),
    Stage("score", score, outputs.DASHBOARD_FILES, publishes=True),
    Stage(
        "validate",
        validate,
        (outputs.VALIDATION_REPORT,),
        reads=(schemas.EXPECTED_VOLUMES,),
    ),
)
