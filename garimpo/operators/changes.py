"""Change data capture (CDC) for establishments, tolerating late, duplicate and out-of-order changes.

Snapshot rows and changes are normalized to a common schema, the *entry*: an establishment's full
state plus its ordering columns. The latest entry defines the current state. Selecting it is
idempotent and order-independent, so jobs built on it can process or replay batches in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from garimpo.operators.extraction import IS_ACTIVE
from garimpo.operators.keyed import last_per_key
from garimpo.operators.ordering import MAX_ROWS_PER_KEY, KeyedWindow, has_hot_key

# The payload columns of a change record.
STATE_COLUMNS = """
    cnpj cnpj_basico matriz_filial situacao_cadastral data_inicio_atividades cnae_fiscal uf
    municipio""".split()
# The columns tracked in the version history.
TRACKED_COLUMNS = ("situacao_cadastral", "municipio", "cnae_fiscal")

# Both are null in a snapshot entry, so it sorts before every change.
CHANGE_ORDER = ("alterado_em", "mudanca_id")

IS_VALID_CHANGE = "alterado_em IS NOT NULL AND operacao IN ('I', 'U', 'D')"


def snapshot_to_entries(establishments: DataFrame) -> DataFrame:
    """Convert snapshot rows to entries."""
    return establishments.selectExpr(
        *STATE_COLUMNS,
        "timestamp(NULL) AS alterado_em",
        "bigint(NULL) AS mudanca_id",
        "false AS deleted",
    )


def changes_to_entries(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert changes with a timestamp and known operation to entries, keeping ``extra_columns``."""
    valid_changes = changes.where(IS_VALID_CHANGE)
    return valid_changes.selectExpr(
        *STATE_COLUMNS, *CHANGE_ORDER, "operacao = 'D' AS deleted", *extra_columns
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes with their rejection ``reason``."""
    reason = "IF(alterado_em IS NULL, 'missing_time', 'unknown_operation') AS reason"
    return changes.where(f"({IS_VALID_CHANGE}) IS NOT TRUE").selectExpr("*", reason)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each establishment.

    Deletes are kept as tombstones so that they supersede older changes that arrive late.
    """
    return last_per_key(entries, ["cnpj"], CHANGE_ORDER)


def get_current_state(latest_entries: DataFrame) -> DataFrame:
    """Return the non-deleted establishments from ``get_latest_entries`` with their change id."""
    return latest_entries.where("NOT deleted").selectExpr(*STATE_COLUMNS, "mudanca_id")


def build_version_history(
    snapshot: DataFrame, changes: DataFrame, max_rows_per_key: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Build SCD Type 2 history: a row per establishment and period of unchanged tracked columns."""
    state = f"IF(deleted, NULL, struct({', '.join(TRACKED_COLUMNS)})) AS state"
    entries = snapshot.unionByName(changes).selectExpr("cnpj", *CHANGE_ORDER, state)
    latest_per_timestamp = last_per_key(
        entries, ["cnpj", "alterado_em"], ["mudanca_id"]
    )
    is_skewed = has_hot_key(changes, "cnpj", max_rows_per_key)
    return (
        KeyedWindow.of(
            latest_per_timestamp, ["cnpj"], ["alterado_em"], sliced=is_skewed
        )
        .with_previous("state", "state_before")
        .where("state IS DISTINCT FROM state_before")
        .with_next("alterado_em", "valid_to")
        .with_running_count("state IS NOT NULL", "version_no")
        .rows()
        .where("state IS NOT NULL")
        .selectExpr(
            "cnpj",
            "int(version_no) AS version_no",
            "state.*",
            "alterado_em AS valid_from",
            "valid_to",
        )
    )


def detect_status_changes(
    entries: DataFrame, max_rows_per_key: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Return the changes that deactivate or reactivate a previously seen establishment."""
    state = f"""named_struct(
        'status', IF(deleted, 'deleted', situacao_cadastral),
        'active', (NOT deleted AND {IS_ACTIVE}) IS TRUE) AS state"""
    is_skewed = has_hot_key(entries, "cnpj", max_rows_per_key)
    entries = entries.selectExpr("cnpj", *CHANGE_ORDER, state).distinct()
    return (
        KeyedWindow.of(entries, ["cnpj"], CHANGE_ORDER, sliced=is_skewed)
        .with_previous("state", "state_before")
        .rows()
        .where("state.active <> state_before.active")
        .selectExpr(
            "mudanca_id",
            "cnpj",
            "alterado_em",
            "IF(state.active, 'reactivated', 'deactivated') AS alert",
            "state_before.status AS status_before",
            "state.status AS status_after",
        )
    )
