"""Export the national establishment table for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from garimpo.functions.sql import literal
from garimpo.operators.extraction import IS_ACTIVE_HEAD_OFFICE
from garimpo.sources.csv import CsvExport
from garimpo.sources.files import Location, PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.schemas import ESTABLISHMENTS, TEXT
from garimpo.sources.scratch import resolve_output_folder


def csv_export_round_trip(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Export the establishments as spreadsheet-friendly CSV and read back all or selected columns.

    As in a spreadsheet, empty strings and nulls are both read as null. Other values are preserved.
    """
    export = CsvExport(
        resolve_output_folder(spark, out_dir, "export"), ESTABLISHMENTS.name
    )
    export.replace(Registry(spark, data_dir).establishments)
    return export.read(ESTABLISHMENTS.schema, columns, empty_as_null=True)


class StatePartitionedExport:
    """Parquet export of the establishments, partitioned by state and sorted by municipality.

    The layout enables partition pruning by state and row group skipping by municipality. The export
    uses the input table's name, so ``Registry`` can read it in place of the original.
    """

    # Partition values cannot distinguish null from an empty string, so the data files keep ``uf``.
    _FOLDER = "estado"

    def __init__(self, folder: Location):
        self.location = folder / f"{ESTABLISHMENTS.name}.parquet"

    def replace_all(self, establishments: DataFrame) -> None:
        """Overwrite the entire export with the deduplicated ``establishments``."""
        self._write(establishments, overwrite="static")

    def replace_states(self, establishments: DataFrame) -> None:
        """Overwrite only the state partitions present in ``establishments``."""
        self._write(establishments, overwrite="dynamic")

    def read(self, state: str | None = None) -> DataFrame:
        """Read all rows or one state's partition. An empty string selects rows without a state."""
        schema = StructType([*ESTABLISHMENTS.schema, StructField(self._FOLDER, TEXT)])
        df = self.location.spark.read.schema(schema).parquet(self.location.path)
        if state is not None:
            df = df.where(f"{self._FOLDER} <=> {self._folder_of(literal(state))}")
        return df.drop(self._FOLDER)

    def _write(self, establishments: DataFrame, overwrite: str) -> None:
        (
            establishments.distinct()
            .withColumn(self._FOLDER, F.expr(self._folder_of("uf")))
            # Rebalance to co-locate each state's rows and split large states into target-size files.
            .hint("rebalance", self._FOLDER)
            .sortWithinPartitions(self._FOLDER, "municipio")
            .write.option("partitionOverwriteMode", overwrite)
            .parquet(
                self.location.claim().path, mode="overwrite", partitionBy=self._FOLDER
            )
        )

    @staticmethod
    def _folder_of(state_expr: str) -> str:
        return f"url_encode(nullif({state_expr}, ''))"


def store_registry_by_state(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Write deduplicated establishments partitioned by state and return counts per municipality."""
    export = StatePartitionedExport(resolve_output_folder(spark, out_dir, "states"))
    export.replace_all(Registry(spark, data_dir).establishments)
    return (
        export.read()
        .fillna("", ["uf", "municipio"])
        .groupBy("uf", "municipio")
        .agg(
            F.expr("count(*) AS establishments"),
            F.expr(f"count_if({IS_ACTIVE_HEAD_OFFICE}) AS active_head_offices"),
        )
    )
