"""The registry-to-leads pipeline, exposed as lazy DataFrames that most jobs build on."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.operators import cleaning, extraction, leads, sizing
from garimpo.operators.keyed import MAX_BROADCAST_ROWS
from garimpo.operators.region import Region
from garimpo.operators.salting import Salt
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources.files import PathLike
from garimpo.sources.metadata import is_below_broadcast_threshold, get_table_size_bytes
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import materialize

# At or above this size, it is worth running a small extra job to reduce a table's scan or shuffle.
LARGE_TABLE_BYTES = 128 * 2**20


class Funnel:
    """Lead pipeline stages: registry, extract, prepared companies, scored companies and leads.

    Spark evaluates only the rules that a job's result depends on. The only intermediate result
    that is materialized is the regional subset of a large table, so the table is scanned once.
    """

    def __init__(
        self, spark: SparkSession, data_dir: PathLike, rules: Rules = DEFAULT_RULES
    ):
        self.registry = Registry(spark, data_dir)
        self.rules = rules

    @cached_property
    def region(self) -> Region:
        """The target municipalities."""
        return Region(self.registry.municipalities)

    @cached_property
    def head_offices(self) -> DataFrame:
        """The region's active head offices, with ``municipio_nome``."""
        establishments = self.registry.establishments
        if get_table_size_bytes(establishments) >= LARGE_TABLE_BYTES:
            establishments = self.registry.establishments_in(self.region.codes)
        offices = self.region.named(
            establishments.where(extraction.IS_ACTIVE_HEAD_OFFICE)
        )
        return self.stored_if_large(offices)

    @cached_property
    def extracted(self) -> DataFrame:
        """The region's active head offices with company attributes, as raw registry values."""
        return self.extract(self.head_offices)

    @cached_property
    def sector_counts(self) -> DataFrame:
        """Extracted row counts per municipality and sector."""
        return sizing.count_sectors(self.extracted, self.rules)

    @cached_property
    def prepared(self) -> DataFrame:
        """The extract after cleaning, type casting and segmentation."""
        return cleaning.prepare(self.extracted, self.rules)

    @cached_property
    def scored(self) -> DataFrame:
        """Active prepared rows with their score and source id, not deduplicated by company."""
        return self.score(self.extracted)

    def best_rows(self, *columns: str) -> DataFrame:
        """Return each company's top-scoring row, with its ids, segment, score and ``columns``."""
        return leads.best_rows(leads.select_lead_columns(self.scored, *columns))

    def leads(self, *columns: str) -> DataFrame:
        """Return the ``best_rows`` that meet the score cutoff, with their ``ltv_estimado``."""
        return leads.select_qualified_leads(
            leads.select_lead_columns(self.scored, *columns), self.rules
        )

    def extract(self, establishments: DataFrame) -> DataFrame:
        """Run the extraction on any registry subset, from one municipality to the whole country.

        A region is usually a small fraction of the country. If its offices are few enough to
        broadcast, their CNPJ roots filter companies and partners with a map-side semi join, so the
        rest of the country is never shuffled. Otherwise the three tables are joined in a single
        shuffle on the company key.
        """
        offices = establishments.where(extraction.IS_ACTIVE_HEAD_OFFICE)
        companies = self.registry.companies
        partners = self.registry.partners
        if (
            get_table_size_bytes(companies) >= LARGE_TABLE_BYTES
            and offices.count() <= MAX_BROADCAST_ROWS
        ):
            company_keys = F.broadcast(offices.select("cnpj_basico"))
            eligible = extraction.filter_eligible_companies(companies, self.rules)
            companies = materialize(eligible.join(company_keys, "cnpj_basico", "semi"))
            partners = partners.join(company_keys, "cnpj_basico", "semi")
        salt = extraction.UNSALTED
        if not is_below_broadcast_threshold(companies):
            salt = Salt.sampled(offices, companies, "cnpj_basico")
        return extraction.extract(offices, companies, partners, self.rules, salt)

    def stored_if_large(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if the registry is large, before it is counted, sampled and joined."""
        is_large = (
            get_table_size_bytes(self.registry.establishments) >= LARGE_TABLE_BYTES
        )
        return materialize(df) if is_large else df

    def score(self, extracted: DataFrame) -> DataFrame:
        """Prepare and score an extract, keeping the source id as a tiebreaker between leads."""
        return leads.prepare_and_score(leads.with_source_id(extracted), self.rules)
