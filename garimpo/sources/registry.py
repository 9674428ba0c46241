"""Read the company registry and related feeds from a data folder."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.errors import MissingInputError
from garimpo.functions.parsing import padded_id
from garimpo.functions.sql import literal, map_values, is_in
from garimpo.session import PLAN_DEFAULTS, apply_defaults
from garimpo.sources import schemas
from garimpo.sources.csv import read_text_table
from garimpo.sources.files import Location, PathLike
from garimpo.sources.metadata import is_integer_column
from garimpo.sources.schemas import Table

MUNICIPALITY_CODE_WIDTH = 4

_NUMERIC_CODE_PATTERN = " *[0-9]{1,9} *"


class Registry:
    """Reads input tables from ``<data_dir>/<table>.parquet``, either a single file or a folder.

    Manually maintained or spreadsheet-sourced tables, such as the region, may instead be a
    ``<table>.csv`` with a header. Tables are loaded lazily, so a job requires only those it reads.
    """

    def __init__(self, spark: SparkSession, data_dir: PathLike):
        self.spark = spark
        self.folder = Location(spark, data_dir)
        apply_defaults(spark, PLAN_DEFAULTS)

    @cached_property
    def establishments(self) -> DataFrame:
        """One row per head office or branch; may contain duplicates."""
        return self.establishments_in(None)

    @cached_property
    def companies(self) -> DataFrame:
        """One row per company; may contain duplicates."""
        return self.read(schemas.COMPANIES)

    @cached_property
    def partners(self) -> DataFrame:
        """One row per company and partner."""
        return self.read(schemas.PARTNERS)

    @cached_property
    def municipalities(self) -> DataFrame:
        """Municipality dimension for the target region, one row per tax-office code."""
        return self.read(schemas.MUNICIPALITIES)

    @cached_property
    def company_lines(self) -> DataFrame:
        """Raw text lines from the monthly company files."""
        return self.read(schemas.COMPANY_LINES)

    @cached_property
    def changes(self) -> DataFrame:
        """CDC feed of establishment inserts, updates and deletes since the snapshot."""
        return self.read(schemas.CHANGES)

    @cached_property
    def job_movements(self) -> DataFrame:
        """Reported hires and separations."""
        return self.read(schemas.JOB_MOVEMENTS)

    @cached_property
    def contacts(self) -> DataFrame:
        """Sales contacts and their outcomes."""
        return self.read(schemas.CONTACTS)

    @cached_property
    def expected_volumes(self) -> DataFrame:
        """External estimates of the number of companies per municipality."""
        return self.read(schemas.EXPECTED_VOLUMES)

    @cached_property
    def dump(self) -> DataFrame:
        """A flat registry dump. Its headers vary, so it is read raw and normalized downstream."""
        return self._read_as_stored(schemas.REGISTRY_DUMP)

    @cached_property
    def official_counts(self) -> DataFrame:
        """Counts per sector from the statistics office, read without enforcing a schema."""
        return self._read_as_stored(schemas.OFFICIAL_COUNTS)

    def establishments_in(self, codes: Sequence[str] | None) -> DataFrame:
        """Return establishments in the given municipalities, or all if ``codes`` is None.

        Some registries store the municipality as an integer. The filter values are cast instead of
        the column, so Parquet predicate pushdown works for either type. The result always has
        string codes: integers use the municipality dimension's format, with or without leading
        zeros, and are zero-padded if missing from the dimension.
        """
        df = self.read(schemas.ESTABLISHMENTS)
        is_parquet = _is_parquet(self.locate(schemas.ESTABLISHMENTS))
        if not (is_parquet and is_integer_column(df, "municipio")):
            return df if codes is None else df.where(is_in("municipio", codes))
        int_code_schema = schemas.text_schema(
            " ".join(df.columns), municipio=schemas.BIGINT
        )
        df = self.read(schemas.ESTABLISHMENTS._replace(schema=int_code_schema))
        if codes is not None:
            int_codes = [
                int(code) for code in codes if re.fullmatch(_NUMERIC_CODE_PATTERN, code)
            ]
            df = df.where(is_in("municipio", int_codes))
        padded_code = padded_id("municipio", MUNICIPALITY_CODE_WIDTH)
        mapped_code = F.expr(map_values("municipio", self._unpadded_codes))
        return df.withColumn("municipio", F.coalesce(mapped_code, padded_code))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        location = self.locate(table)
        if _is_parquet(location):
            df = self.spark.read.schema(table.schema).parquet(location.path)
            # Partition discovery adds partition columns even if the schema does not declare them.
            return (
                df
                if df.columns == table.schema.names
                else df.select(table.schema.names)
            )
        cast_exprs = (
            f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        )
        return read_text_table(location).selectExpr(*cast_exprs)

    def locate(self, table: Table) -> Location:
        """Return a table's location, or raise ``MissingInputError`` if it does not exist."""
        for extension in ("parquet", "csv"):
            location = self.folder / f"{table.name}.{extension}"
            if location.exists():
                return location
        raise MissingInputError(
            f"Input table {table.name} is missing from {self.folder}"
        )

    def fingerprint(self, table: Table) -> str | None:
        """Return a table fingerprint that changes on overwrite or append, or None if missing."""
        try:
            location = self.locate(table)
        except MissingInputError:
            return None
        return f"{location}:{location.fingerprint()}"

    @cached_property
    def _unpadded_codes(self) -> dict[int, str]:
        """Integer-to-string lookup for the region's codes that lack the standard zero padding."""
        if self.fingerprint(schemas.MUNICIPALITIES) is None:
            return {}
        numeric_df = self.municipalities.where(
            f"rf RLIKE {literal(f'^{_NUMERIC_CODE_PATTERN}$')}"
        )
        codes = {code for (code,) in numeric_df.select("rf").collect()}
        pad_format = f"0{MUNICIPALITY_CODE_WIDTH}d"
        return {
            int(code): code
            for code in sorted(codes)
            if format(int(code), pad_format) not in codes
        }

    def _read_as_stored(self, table: Table) -> DataFrame:
        location = self.locate(table)
        if _is_parquet(location):
            return self.spark.read.parquet(location.path)
        return read_text_table(location)


def _is_parquet(location: Location) -> bool:
    return location.path.endswith(".parquet")
