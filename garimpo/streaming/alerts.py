"""Streaming jobs that alert sales to registry changes and track follow-up contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.errors import MissingInputError
from garimpo.functions.dates import utc_date
from garimpo.operators import changes, extraction
from garimpo.operators.keyed import broadcast_if_small, first_per_key, join_aggregate
from garimpo.operators.leads import prepare_and_score, with_value
from garimpo.plans.funnel import Funnel
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.sources import schemas
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.store import MAX_FOLDERS, Commit
from garimpo.streaming.runner import StreamJob, once_per_id, read_table_stream

NEW_LEAD_TABLE = "novos_leads"
STATUS_TABLE = "alertas_situacao"
FOLLOW_UP_TABLE = "contatos_apos_mudanca"

_WATCHED_TABLE = "empresas_observadas"
_STATUS_LOG_TABLE = "situacoes"
_STATUS_LOG_COLUMNS = ["cnpj", *changes.CHANGE_ORDER, "deleted", "situacao_cadastral"]
_EVENT_LOG_TABLE = "mudancas_e_contatos"

_MICROS_PER_SECOND = 1_000_000


def stream_new_leads(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain one alert per company, for the earliest change that qualifies it as a lead.

    Each change is scored like an establishment, using its age on the change date. Alerts are never
    retracted, but are updated if an earlier qualifying change arrives late.
    """
    funnel = Funnel(spark, data_dir, rules)
    registry = funnel.registry
    job = StreamJob(spark, out_dir, "new_leads")
    if _WATCHED_TABLE not in job.store:
        # Materialize the companies that are not yet leads once, to avoid recomputing them per batch.
        profiles = extraction.build_company_profiles(
            registry.companies, registry.partners, rules
        )
        non_leads = profiles.join(funnel.leads(), "cnpj_basico", "anti")
        with job.store.commit() as initial_commit:
            initial_commit.replace(_WATCHED_TABLE, non_leads, index="cnpj_basico")

    def upsert_lead_alerts(batch: DataFrame, commit: Commit) -> None:
        regional_changes = funnel.region.named(
            changes.changes_to_entries(batch).where("NOT deleted")
        )
        companies = commit.read_matching(_WATCHED_TABLE, regional_changes)
        head_offices = extraction.join_head_offices(
            regional_changes.distinct(), companies
        )
        with_change_date = head_offices.withColumn(
            "changed_on", utc_date("alterado_em")
        )
        scored = prepare_and_score(with_change_date, rules, age_on="changed_on")
        qualifying = scored.where(f"score >= {rules.lead_cut:d}").select(
            "cnpj_basico",
            "mudanca_id",
            "alterado_em",
            "municipio_nome",
            "segmento",
            "score",
        )
        alerts = with_value(qualifying, rules)
        write = commit.replace
        if NEW_LEAD_TABLE in commit:
            existing_alerts = commit.read_matching(NEW_LEAD_TABLE, regional_changes)
            alerts = alerts.union(existing_alerts)
            write = commit.upsert
        earliest_alerts = first_per_key(alerts, ["cnpj_basico"], changes.CHANGE_ORDER)
        write(NEW_LEAD_TABLE, earliest_alerts, "cnpj_basico")

    return job.catch_up(
        read_table_stream(registry, schemas.CHANGES), upsert_lead_alerts
    ).read(NEW_LEAD_TABLE)


def stream_status_alerts(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Maintain an alert for each change that deactivates or reactivates an establishment.

    Late changes are applied in event-time order, which can insert, update or delete adjacent alerts.
    """
    registry = Registry(spark, data_dir)
    job = StreamJob(spark, out_dir, "status_alerts")
    if _STATUS_LOG_TABLE not in job.store:
        snapshot = changes.snapshot_to_entries(registry.establishments).select(
            _STATUS_LOG_COLUMNS
        )
        with job.store.commit() as initial_commit:
            initial_commit.replace(_STATUS_LOG_TABLE, snapshot.distinct(), index="cnpj")
    change_stream = read_table_stream(registry, schemas.CHANGES)
    return job.catch_up(change_stream, _update_status_alerts).read(STATUS_TABLE)


def stream_change_follow_up(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    hours: int = 168,
    salts: int = 3,
) -> DataFrame:
    """Join each change to an active head office with the company's contacts in the next ``hours``.

    Matches are emitted regardless of arrival order or lateness. The join is salted, spreading each
    company and time bucket over ``salts`` squared keys. The output is append-only, so ``hours``
    must stay the same for a given ``out_dir``.
    """
    registry = Registry(spark, data_dir)
    window_micros = hours * 3_600 * _MICROS_PER_SECOND
    triggers = (
        changes.changes_to_entries(read_table_stream(registry, schemas.CHANGES))
        .where(f"NOT deleted AND {extraction.IS_ACTIVE_HEAD_OFFICE}")
        .selectExpr("mudanca_id", "cnpj_basico", "unix_micros(alterado_em) AS changed")
        .transform(once_per_id, "mudanca_id")
    )
    contacts = (
        read_table_stream(registry, schemas.CONTACTS)
        .where("cnpj_basico IS NOT NULL AND contatado_em IS NOT NULL")
        .withColumn("called", F.unix_micros("contatado_em"))
        .select("contato_id", "cnpj_basico", "convertido", "called")
        .transform(once_per_id, "contato_id")
    )
    events = triggers.unionByName(contacts, allowMissingColumns=True).selectExpr(
        "* EXCEPT (changed, called)",
        "changed IS NOT NULL AS is_trigger",
        "coalesce(changed, called) AS instant",
    )
    job = StreamJob(spark, out_dir, "change_follow_up")
    if job.store.deliveries and _EVENT_LOG_TABLE not in job.store:
        raise MissingInputError(
            f"The pairs at {job.store.root} have no event log; start again in a new folder"
        )

    # A stream-stream join would write every salted copy to the state store, one row at a time.
    def append_follow_ups(batch: DataFrame, commit: Commit) -> None:
        new_events = commit.append(_EVENT_LOG_TABLE, batch)
        if _EVENT_LOG_TABLE in job.store:
            prior_events = _filter_events_in_window(
                job.store.read(_EVENT_LOG_TABLE), new_events, window_micros
            )
            pairs = _join_follow_up_contacts(
                new_events, new_events.union(prior_events), window_micros, salts
            )
            pairs = pairs.union(
                _join_follow_up_contacts(prior_events, new_events, window_micros, salts)
            )
        else:
            pairs = _join_follow_up_contacts(
                new_events, new_events, window_micros, salts
            )
        commit.append(FOLLOW_UP_TABLE, pairs)
        if len(commit.folders(_EVENT_LOG_TABLE)) > MAX_FOLDERS:
            # Compact by event time: the store's own compaction would break time-based data skipping.
            commit.replace(
                _EVENT_LOG_TABLE, commit.read(_EVENT_LOG_TABLE), index="instant"
            )

    return job.catch_up(events, append_follow_ups).read(FOLLOW_UP_TABLE)


def _filter_events_in_window(
    event_log: DataFrame, new_events: DataFrame, window_micros: int
) -> DataFrame:
    """Filter the log to the companies and time range of ``new_events``, padded by the join window.

    The time predicate is pushed down to the Parquet scan, which skips batches outside the range.
    """
    event_count, min_time, max_time = new_events.selectExpr(
        "count(*)", "min(instant)", "max(instant)"
    ).head()
    if not event_count:
        return event_log.limit(0)
    events_in_range = event_log.where(
        f"instant BETWEEN {min_time - window_micros} AND {max_time + window_micros}"
    )
    companies = broadcast_if_small(
        new_events.select("cnpj_basico").distinct(), event_count
    )
    return join_aggregate(events_in_range, companies, "cnpj_basico", "semi")[
        event_log.columns
    ]


def _join_follow_up_contacts(
    left: DataFrame, right: DataFrame, window_micros: int, salts: int
) -> DataFrame:
    """Range join the trigger events in ``left`` to their follow-up contacts in ``right``."""
    explode_salts = f"explode(sequence(0L, {salts - 1:d}))"
    # Bucket time by window length and replicate each change to its own bucket and the next. This
    # spreads a frequently contacted company over many join keys and only compares rows close in time.
    triggers = (
        left.where("is_trigger")
        .selectExpr("mudanca_id", "cnpj_basico", "instant AS changed")
        .withColumn("start", F.expr(f"changed - pmod(changed, {window_micros})"))
        .selectExpr(
            "* EXCEPT (start)",
            f"explode(array(start, start + {window_micros})) AS period",
        )
        .selectExpr(
            "*",
            f"pmod(xxhash64(mudanca_id), {salts:d}) AS row",
            f"{explode_salts} AS column",
        )
    )
    contacts = (
        right.where("NOT is_trigger")
        .selectExpr("contato_id", "cnpj_basico", "convertido", "instant AS called")
        .withColumn("period", F.expr(f"called - pmod(called, {window_micros})"))
        .selectExpr(
            "*",
            f"{explode_salts} AS row",
            f"pmod(xxhash64(contato_id), {salts:d}) AS column",
        )
    )
    return (
        triggers.join(contacts, ["cnpj_basico", "period", "row", "column"])
        .where(f"called >= changed AND called < changed + {window_micros}")
        .selectExpr(
            "mudanca_id",
            "contato_id",
            "cnpj_basico",
            f"(called - changed) DIV {_MICROS_PER_SECOND} AS delay_seconds",
            "convertido",
        )
    )


def _update_status_alerts(batch: DataFrame, commit: Commit) -> None:
    """Append the batch to the status log and upsert changed alerts for the affected establishments."""
    entries = changes.changes_to_entries(batch).select(_STATUS_LOG_COLUMNS)
    new_entries = commit.append(_STATUS_LOG_TABLE, entries.distinct())
    alerts = changes.detect_status_changes(
        commit.read_matching(_STATUS_LOG_TABLE, new_entries)
    )
    if STATUS_TABLE not in commit:
        commit.replace(STATUS_TABLE, alerts, index="cnpj")
        return
    existing_alerts = commit.read_matching(STATUS_TABLE, new_entries)
    alert_diff = (
        alerts.selectExpr("*", "1 AS sign")
        .union(existing_alerts.selectExpr("*", "-1"))
        .groupBy(alerts.columns)
        .agg(F.expr("sum(sign) AS sign"))
        .where("sign <> 0")
    )
    updates = first_per_key(alert_diff, ["mudanca_id"], ["-sign"])
    commit.upsert(STATUS_TABLE, updates, "mudanca_id", removed="sign < 0")
