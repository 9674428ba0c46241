"""Spreadsheet-compatible CSV exports that round-trip losslessly.

An export is a folder of part files, which allows parallel reads and writes. Each part is UTF-8
with a byte-order mark and a header, and embedded quotes are escaped by doubling. Nulls are written
as empty fields and empty strings as ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from garimpo.errors import MissingInputError
from garimpo.sources.files import SUCCESS_MARKER, Location

BYTE_ORDER_MARK = "\ufeff"

# Spark reads any field equal to nullValue as null, and the default is the empty string. Unicode
# noncharacters never occur in interchanged text, so this sentinel preserves empty strings.
_UNUSED_NULL_MARKER = "\ufdd0\uffff\ufdd0"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to NUL, which would strip NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_text_table(location: Location) -> DataFrame:
    """Read a CSV file or folder with a header, using string columns to preserve leading zeros."""
    return location.spark.read.csv(location.path, multiLine=True, **_CSV_OPTIONS)


class CsvExport:
    """A CSV export named ``name`` under ``folder``. Other folder contents are not modified."""

    def __init__(self, folder: Location, name: str):
        self.name = name
        self.location = folder / name
        self._marker = self.location / SUCCESS_MARKER

    def replace(self, df: DataFrame) -> None:
        """Overwrite the export with ``df``, preserving any sort order across part files."""
        first_column = df.columns[0]
        bom_df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
        bom_df.write.csv(
            self.location.claim().path, mode="overwrite", lineSep="\n", **_CSV_OPTIONS
        )
        if not self._marker.exists():
            # Some clusters disable the output committer's _SUCCESS marker.
            self._marker.create_text("")

    def is_complete(self) -> bool:
        """Return whether the success marker exists. Partial exports are treated as missing."""
        return self._marker.exists()

    def fingerprint(self) -> str | None:
        """Return a fingerprint that changes on rewrite, or None if the export is incomplete."""
        return self.location.fingerprint() if self.is_complete() else None

    def read(
        self,
        schema: StructType,
        columns: Sequence[str] | None = None,
        *,
        empty_as_null: bool = False,
    ) -> DataFrame:
        """Read all or selected columns, failing if a header or value does not match ``schema``."""
        if not self.is_complete():
            raise MissingInputError(
                f"{self.name} is missing or unfinished at {self.location}"
            )
        df = self.location.spark.read.csv(
            self.location.path,
            schema=schema,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue="" if empty_as_null else _UNUSED_NULL_MARKER,
            **_CSV_OPTIONS,
        )
        return df.select(*columns) if columns else df
