"""Output definitions and directory layout of a monthly run.

::

    raw/          empresas_raw, caged_saldo_setores
    processed/    empresas_segmentadas, setor_relevante
    dashboards/   distribuicao_score, leads_qualificados, tam_por_municipio, setores_ranking
    validation/   validation_report
    dashboard_store/   the four dashboard tables, in Parquet
    aggregate_store/   the two dashboard tables without company-level rows
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from garimpo.functions.sql import quoted
from garimpo.operators.extraction import EXTRACT_COLUMNS
from garimpo.operators.leads import SOURCE_ID
from garimpo.sources.csv import CsvExport
from garimpo.sources.files import PathLike
from garimpo.sources.schemas import BIGINT, DATE, DOUBLE, INT, text_schema
from garimpo.sources.scratch import resolve_output_folder, staged
from garimpo.sources.store import TableStore

# Data types of the non-string output columns.
_COLUMN_TYPES = {
    "data_inicio_atividade": DATE,
    "ddd1": BIGINT,
    "telefone1": BIGINT,
    "capital_social": DOUBLE,
    "qtd_socios": BIGINT,
    "anos_operacao": DOUBLE,
    "score": INT,
    "score_ordem": INT,
    "ltv_estimado": BIGINT,
    "n_empresas": BIGINT,
    "quantidade": BIGINT,
    "score_medio": DOUBLE,
    "hot_leads": BIGINT,
    "ltv_total_estimado": BIGINT,
    "ltv_hot_leads_estimado": BIGINT,
    "observed": DOUBLE,
    "lower_bound": DOUBLE,
    "upper_bound": DOUBLE,
}

_EXTRACTED_COLUMNS = " ".join(EXTRACT_COLUMNS)
_CLEANED_COLUMNS = " ".join(
    "cnpj_completo" if name == "cnpj" else name for name in EXTRACT_COLUMNS
)
_PREPARED_COLUMNS = f"{_CLEANED_COLUMNS} anos_operacao segmento secao_cnae setor_nome"
_SCORED_COLUMNS = f"{_PREPARED_COLUMNS} score score_label score_ordem faixa_score"
_SECTOR_COLUMNS = "municipio_nome secao_nome n_empresas ano_referencia"
_MARKET_COLUMNS = """municipio_nome segmento quantidade score_medio hot_leads ltv_total_estimado
    ltv_hot_leads_estimado"""
_VALIDATION_COLUMNS = "check_name subject observed lower_bound upper_bound status"


class Output(NamedTuple):
    """A CSV output of the run."""

    folder: str
    name: str
    schema: StructType


EXTRACT = Output(
    "raw", "empresas_raw", text_schema(_EXTRACTED_COLUMNS, qtd_socios=BIGINT)
)
SECTOR_COUNTS = Output(
    "raw", "caged_saldo_setores", text_schema(_SECTOR_COLUMNS, **_COLUMN_TYPES)
)
SEGMENTED = Output(
    "processed",
    "empresas_segmentadas",
    text_schema(f"{_PREPARED_COLUMNS} {SOURCE_ID}", **_COLUMN_TYPES),
)
CLEAN_SECTORS = Output("processed", "setor_relevante", SECTOR_COUNTS.schema)
SCORES = Output(
    "dashboards", "distribuicao_score", text_schema(_SCORED_COLUMNS, **_COLUMN_TYPES)
)
LEADS = Output(
    "dashboards",
    "leads_qualificados",
    text_schema(f"{_SCORED_COLUMNS} ltv_estimado", **_COLUMN_TYPES),
)
MARKET = Output(
    "dashboards", "tam_por_municipio", text_schema(_MARKET_COLUMNS, **_COLUMN_TYPES)
)
RANKING = Output("dashboards", "setores_ranking", SECTOR_COUNTS.schema)
VALIDATION_REPORT = Output(
    "validation", "validation_report", text_schema(_VALIDATION_COLUMNS, **_COLUMN_TYPES)
)

DASHBOARD_STORE = "dashboard_store"
AGGREGATE_STORE = "aggregate_store"
DASHBOARD_FILES = (LEADS, MARKET, RANKING, SCORES)
DASHBOARD_TABLES = tuple(output.name for output in DASHBOARD_FILES)

# A run is incomplete if any of these outputs is missing.
REQUIRED_OUTPUTS = (EXTRACT, SEGMENTED, CLEAN_SECTORS, LEADS, MARKET, RANKING)


class RunFolder:
    """The output directory of a run. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, out_dir: PathLike | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, out_dir, "run")
        self._scratch: ExitStack | None = None
        self._handed_over: dict[str, DataFrame] = {}

    @contextmanager
    def handing_over(self) -> Iterator[None]:
        """Pass company rows between stages as temporary Parquet files within this context.

        The CSV outputs are still written, but they are not splittable and allow no column pruning.
        """
        try:
            with ExitStack() as self._scratch:
                yield
        finally:
            self._scratch, self._handed_over = None, {}

    def export(self, output: Output) -> CsvExport:
        """Return the CSV export for ``output``."""
        return CsvExport(self.root / output.folder, output.name)

    def has(self, output: Output) -> bool:
        """Return whether the output was completely written."""
        return self.export(output).is_complete()

    def replace(self, output: Output, df: DataFrame) -> DataFrame:
        """Overwrite the output with its columns from ``df``, preserving order, and read it back."""
        df = df.selectExpr(*map(quoted, output.schema.names))
        if self._scratch and output in (EXTRACT, SEGMENTED):
            df = self._handed_over[output.name] = self._scratch.enter_context(
                staged(df)
            )
        self.export(output).replace(df)
        return self.read(output)

    def read(self, output: Output) -> DataFrame:
        """Read an output with its declared schema."""
        return self.export(output).read(output.schema)

    def handed_over(self, output: Output) -> DataFrame | None:
        """Return the DataFrame staged for ``output`` within ``handing_over``, if any."""
        return self._handed_over.get(output.name)

    def read_as_text(self, output: Output) -> DataFrame:
        """Read an output with all columns as strings, for stages that do their own parsing."""
        return self.export(output).read(text_schema(" ".join(output.schema.names)))

    def store(self, name: str = DASHBOARD_STORE) -> TableStore:
        """Load the current state of the dashboard store or the aggregate store."""
        return TableStore(self.root / name)

    def missing_outputs(self) -> list[str]:
        """Return the names of required files and stores that are missing, incomplete or corrupt."""
        missing = [output.name for output in REQUIRED_OUTPUTS if not self.has(output)]
        store = self.store()
        is_published = all(map(store.is_intact, DASHBOARD_TABLES))
        return missing if is_published else [*missing, DASHBOARD_STORE]
