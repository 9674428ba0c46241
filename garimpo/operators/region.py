"""Municipality lookups for the target region, by exact or normalized code."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.functions.parsing import normalize_code
from garimpo.operators.keyed import first_per_key
from garimpo.sources.metadata import get_table_size_bytes

OTHER_MUNICIPALITY = "OUTROS"

# Large enough for all 10,000 four-digit codes. Larger tables fall back to a regular join.
MAX_REGION_BYTES = 2**20


class Region:
    """Lookup table of the target market's municipalities, one row per tax-office code ``rf``."""

    def __init__(self, municipalities: DataFrame):
        self.municipalities = municipalities
        self._is_small = get_table_size_bytes(municipalities) <= MAX_REGION_BYTES

    @cached_property
    def codes(self) -> list[str] | None:
        """All municipality codes for predicate pushdown, or ``None`` if too many to collect."""
        if not self._is_small:
            return None
        return sorted(row.rf for row in self.municipalities.select("rf").collect())

    def named(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``municipio_nome`` where ``municipio`` exactly matches a code in the region.

        Unmatched rows are dropped, or kept with a null name if ``how`` is ``"left"``.
        """
        lookup = self.municipalities.selectExpr("rf AS municipio", "municipio_nome")
        return df.join(self.join_side(lookup), "municipio", how)

    def crosswalk(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the name and IBGE code, ignoring padding and leading zeros in ``municipio``.

        Unmatched rows are named ``OUTROS``, or are dropped if ``how`` is ``"inner"``. The lookup is
        deduplicated by normalized code, keeping the smallest ``rf``, so the join never fans out.
        """
        normalized = self.municipalities.withColumn(
            "bare_code", normalize_code("rf")
        ).selectExpr(
            "bare_code",
            "rf",
            "municipio_nome",
            r"IF(ibge RLIKE r'\A\d{1,9}\z', int(ibge), NULL) AS municipio_ibge",
        )
        lookup = first_per_key(normalized, ["bare_code"], ["rf"]).drop("rf")
        return (
            df.withColumn("bare_code", normalize_code("municipio"))
            .join(self.join_side(lookup), "bare_code", how)
            .drop("bare_code")
            .fillna({"municipio_nome": OTHER_MUNICIPALITY})
        )

    def join_side(self, lookup: DataFrame) -> DataFrame:
        """Broadcast a lookup with one row per municipality if the region table is small."""
        return F.broadcast(lookup) if self._is_small else lookup
