"""Streaming ingestion of company files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garimpo.functions.sql import exprs
from garimpo.operators.company_files import ACCEPTED, REJECTION_REASONS
from garimpo.plans.upkeep.companies import LOADED_TABLE, append_lines
from garimpo.sources import schemas
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.store import Commit
from garimpo.streaming.runner import StreamJob, read_table_stream

REPORT_TABLE = "relatorio_carga"

_FILE_KEY = ["remessa", "arquivo"]


def stream_company_files(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Ingest each line of the company files exactly once and maintain a load report per file.

    Accepted rows are appended to a table and rejected lines are quarantined. The report counts
    distinct companies and lines by outcome, even when a file spans multiple micro-batches.
    """
    lines = read_table_stream(Registry(spark, data_dir), schemas.COMPANY_LINES)
    store = StreamJob(spark, out_dir, "company_files").catch_up(lines, _load_batch)
    return store.read(REPORT_TABLE)


def _load_batch(lines: DataFrame, commit: Commit) -> None:
    existing_rows = commit.read(LOADED_TABLE) if LOADED_TABLE in commit else None
    accepted, rejected = append_lines(commit, lines)

    new_companies = accepted.select(*_FILE_KEY, "cnpj_basico").distinct()
    if existing_rows is not None:
        oldest_release = accepted.selectExpr("min(remessa)").scalar()
        existing_keys = existing_rows.where(
            existing_rows.remessa >= oldest_release
        ).select(*new_companies.columns)
        new_companies = new_companies.join(
            existing_keys.distinct(), new_companies.columns, "anti"
        )
    counts = (
        accepted.selectExpr(*_FILE_KEY, f"'{ACCEPTED}' AS outcome")
        .union(rejected.select(*_FILE_KEY, "reason"))
        .unionByName(new_companies, allowMissingColumns=True)
        .selectExpr(
            *_FILE_KEY,
            "bigint(outcome IS NOT NULL) AS line_count",
            f"bigint(outcome <=> '{ACCEPTED}') AS accepted",
            *(
                f"bigint(outcome <=> '{reason}') AS {reason}"
                for reason in REJECTION_REASONS
            ),
            "bigint(cnpj_basico IS NOT NULL) AS companies",
        )
    )
    sum_exprs = exprs(
        *(f"sum({name}) AS {name}" for name in counts.columns if name not in _FILE_KEY)
    )
    commit.replace(
        REPORT_TABLE,
        commit.read_with(REPORT_TABLE, counts).groupBy(*_FILE_KEY).agg(*sum_exprs),
    )
