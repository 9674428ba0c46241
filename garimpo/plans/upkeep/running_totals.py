"""Incrementally maintain a regional aggregate from the change feed, avoiding a full recompute."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.dates import utc_date
from garimpo.functions.sql import literal, is_in
from garimpo.operators import changes, extraction, sizing
from garimpo.operators.leads import SOURCE_ID, prepare_and_score, with_source_id
from garimpo.operators.ordering import shuffle_before_sort
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.session import run_concurrently
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import resolve_output_folder, staged
from garimpo.sources.store import Commit, BatchId, TableStore

Transform = Callable[[DataFrame], DataFrame]

MARKET_TABLE = "tam_por_municipio"


class RunningTotals:
    """A materialized table of sums over the extract, updated incrementally from change batches.

    ``measure`` adds the ``keys`` and ``sums`` columns to extracted rows. The first sum is the row
    count, and a group is dropped when it reaches 0. ``finish`` adds derived columns to the totals.

    A ledger records each establishment's contribution. Each batch appends entries that supersede
    existing ones, then subtracts the old contributions from the totals and adds the new ones. Only
    the establishments in the batch are looked up, scored, shuffled and written.
    """

    def __init__(
        self,
        store: TableStore,
        table: str,
        funnel: Funnel,
        keys: list[str],
        sums: list[str],
        measure: Transform,
        finish: Transform = lambda totals: totals,
    ):
        self._store = store
        self._table = table
        self._funnel = funnel
        self._keys = keys
        self._sums = sums
        self._measure = measure
        self._finish = finish
        self._ledger = f"{table}_ledger"
        self._profiles = f"{table}_companies"
        if table not in store:
            self._start()

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        """Apply one batch of changes. Idempotent: previously applied changes have no effect."""
        numbered_batch = batch.selectExpr("*", "0 AS turn")
        with staged(self.steps(numbered_batch)) as ledger_updates:
            self.book(ledger_updates, commit)

    def steps(self, batches: DataFrame) -> DataFrame:
        """Compute the ledger rows to append for each batch, processing batches in ``turn`` order.

        A backlog needs only one pass over the companies and the ledger instead of one per batch.
        """
        entries = changes.changes_to_entries(batches, "turn")
        profiles, existing_entries = run_concurrently(
            batches.sparkSession,
            partial(self._store.read_matching, self._profiles, entries),
            partial(self._store.read_matching, self._ledger, entries),
        )
        # A change with no contribution must still supersede the previous entry, so each change gets
        # a placeholder row with a null share. Its actual contribution, if any, takes precedence.
        candidates = (
            self._contributions(entries, profiles)
            .union(_build_ledger_rows(entries, share="NULL"))
            .union(existing_entries.selectExpr("cnpj", "NULL", "entry"))
        )
        window = "PARTITION BY cnpj ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return (
            candidates.groupBy("cnpj", "turn")
            .agg(F.expr("max(entry) AS entry"))
            .selectExpr("*", f"max(entry) OVER ({window}) AS superseded")
            .where("superseded IS NULL OR entry > superseded")
            .where("turn IS NOT NULL")
            .sortWithinPartitions("turn")
        )

    def book(self, ledger_updates: DataFrame, commit: Commit) -> None:
        """Append a batch's updates to the ledger and apply their deltas to the totals."""
        previous_totals = commit.read(self._table).selectExpr(*self._keys, *self._sums)
        totals = self._totals(previous_totals.union(self._differences(ledger_updates)))
        run_concurrently(
            ledger_updates.sparkSession,
            partial(
                commit.append, self._ledger, ledger_updates.select("cnpj", "entry")
            ),
            partial(commit.replace, self._table, totals),
        )

    def _start(self) -> None:
        funnel = self._funnel
        registry = self._funnel.registry
        profiles = extraction.build_company_profiles(
            registry.companies, registry.partners, funnel.rules
        )
        snapshot = changes.snapshot_to_entries(funnel.head_offices).selectExpr(
            "*", "NULL AS turn"
        )
        with self._store.commit() as commit:
            profiles = commit.replace(self._profiles, profiles, index="cnpj_basico")
            initial_rows = shuffle_before_sort(
                self._contributions(snapshot, profiles).drop("turn")
            )
            ledger = commit.replace(self._ledger, initial_rows, index="cnpj")
            commit.replace(self._table, self._totals(ledger.select("entry.share.*")))

    def _contributions(self, entries: DataFrame, profiles: DataFrame) -> DataFrame:
        """Build ledger rows for the entries that pass the extraction filters."""
        regional_entries = self._funnel.region.named(
            entries.where("NOT deleted")
        ).distinct()
        with_measures = self._measure(
            extraction.join_head_offices(regional_entries, profiles)
        )
        contribution_exprs = (
            *self._keys,
            *(f"copies * {name} AS {name}" for name in self._sums),
        )
        return _build_ledger_rows(
            with_measures, f"struct({', '.join(contribution_exprs)})"
        )

    def _differences(self, updates: DataFrame) -> DataFrame:
        return (
            updates.selectExpr(
                "stack(2, 1, entry.share, -1, superseded.share) AS (sign, share)"
            )
            .where("share IS NOT NULL")
            .selectExpr(
                *(f"share.{name}" for name in self._keys),
                *(f"sign * share.{name}" for name in self._sums),
            )
        )

    def _totals(self, df: DataFrame) -> DataFrame:
        sums = df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in self._sums)
        )
        return self._finish(sums.where(f"{self._sums[0]} > 0"))


def open_market_totals(store: TableStore, funnel: Funnel) -> RunningTotals:
    """Open the market-size table in ``store``, creating it from the registry snapshot if needed."""
    rules = funnel.rules

    def add_market_measures(extracted: DataFrame) -> DataFrame:
        measure_exprs = (
            f"{expr} AS {name}" for name, expr in sizing.MARKET_SUMS.items()
        )
        scored = prepare_and_score(with_source_id(extracted), rules)
        return scored.selectExpr("*", f"{SOURCE_ID} AS cnpj", *measure_exprs)

    return RunningTotals(
        store,
        MARKET_TABLE,
        funnel,
        keys=["municipio_nome", "segmento"],
        sums=list(sizing.MARKET_SUMS),
        measure=add_market_measures,
        # Keep ``score_sum`` in the table so the next update can recompute the mean score.
        finish=partial(
            sizing.market_measures, keys=["municipio_nome", "score_sum"], rules=rules
        ),
    )


def tam_incremental_update(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the market-size table from the change feed, batched by arrival month.

    Each batch is committed with a digest of its distinct change IDs. A later run with the same
    ``out_dir`` skips a month only if its changes exactly match a committed batch.
    """
    funnel = Funnel(spark, data_dir, rules)
    store = TableStore(resolve_output_folder(spark, out_dir, "market"))
    totals = open_market_totals(store, funnel)
    feed = funnel.registry.changes.withColumn(
        "turn", F.trunc(utc_date("recebido_em"), "month")
    )
    digest_expr = "sum(DISTINCT CAST(xxhash64(mudanca_id) AS DECIMAL(28, 0)))"
    batch_ids = {
        month: BatchId(f"{MARKET_TABLE}/{month:%Y-%m}/{int(digest) % 2**64:016x}")
        for month, digest in sorted(
            feed.groupBy("turn").agg(F.expr(digest_expr)).collect()
        )
    }
    pending = [
        month for month, batch_id in batch_ids.items() if not store.includes(batch_id)
    ]
    if pending:
        with staged(totals.steps(feed.where(is_in("turn", pending)))) as ledger_updates:
            for month in pending:
                with store.commit(batch_ids[month]) as commit:
                    totals.book(
                        ledger_updates.where(f"turn = {literal(month)}"), commit
                    )
    return store.read(MARKET_TABLE).drop("score_sum")


def _build_ledger_rows(entries: DataFrame, share: str) -> DataFrame:
    """Build ledger rows with the ordering fields first in ``entry``, so its max is the latest."""
    entry_expr = f"struct({', '.join(changes.CHANGE_ORDER)}, {share} AS share) AS entry"
    return entries.selectExpr("cnpj", "turn", entry_expr)
