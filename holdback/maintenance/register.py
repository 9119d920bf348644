"""Maintain the third-party register's current snapshot and SCD Type 2 history from a CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from holdback.operators.ordered import (
    next_value,
    with_window_measures,
    last_preceding_value,
    running_count,
)
from holdback.schemas import PARTY_FIELDS
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import store_table
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import resolve_output_folder
from holdback.storage.tables import VersionedTable

STATE_COLUMNS = ("changed_at", "update_id", "deleted", *PARTY_FIELDS)


def updates_to_states(updates: DataFrame) -> DataFrame:
    """Convert each update to the resulting party state. Deletes are tombstones with null fields."""
    return updates.selectExpr(
        "party_id",
        "changed_at",
        "update_id",
        "op = 'D' AS deleted",
        *(f"if(op = 'D', NULL, {name}) AS {name}" for name in PARTY_FIELDS),
    )


def get_latest_states(states: DataFrame, *keys: str) -> DataFrame:
    """Return the latest state for each key, ordered by ``changed_at`` and then ``update_id``."""
    latest_state = F.max(struct(*(name for name in STATE_COLUMNS if name not in keys)))
    return states.groupBy(*keys).agg(latest_state.alias("last")).select(*keys, "last.*")


def _build_initial_states(parties: DataFrame) -> DataFrame:
    """Convert the initial register to states with null timestamps, which sort before any update."""
    return parties.selectExpr(
        "party_id",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS update_id",
        "false AS deleted",
        *PARTY_FIELDS,
    )


def party_register_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the change feed into the register, seeded from ``parties``, and return the result.

    The table keeps each party's last change time and retains deletes as hidden tombstones, so feeds
    can be replayed or applied out of order. Readers see the previous version until a merge commits.
    """
    ledger = open_ledger(spark, source)
    root = resolve_output_folder(spark, output, "register")
    register = VersionedTable(spark, f"{root}/party_register")
    if not register.version:
        register.replace(_build_initial_states(ledger.parties))
    states = register.read().unionByName(updates_to_states(ledger.party_updates))
    register.replace(get_latest_states(states, "party_id"))
    return read_register(spark, root)


def read_register(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current, non-deleted parties from the register under ``output_dir``."""
    register_df = VersionedTable(spark, f"{output_dir}/party_register").read()
    return register_df.where("NOT deleted").selectExpr(
        "party_id", *PARTY_FIELDS, "update_id AS last_update_id"
    )


def party_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the SCD Type 2 party history, with validity intervals [``valid_from``, ``valid_to``).

    No-op updates do not create a version. A deleted party has no version until it is reinserted.
    """
    ledger = open_ledger(spark, source)
    changes = get_latest_states(
        updates_to_states(ledger.party_updates), "party_id", "changed_at"
    )
    timeline = (
        _build_initial_states(ledger.parties)
        .unionByName(changes)
        .select(
            "party_id", "changed_at", struct("deleted", *PARTY_FIELDS).alias("state")
        )
    )
    partition_cols = ["party_id"]
    order_cols = ["changed_at"]
    state_changes = (
        with_window_measures(
            timeline, partition_cols, order_cols, before=last_preceding_value("state")
        )
        .where("state IS DISTINCT FROM before")
        .drop("before")
    )
    versions = with_window_measures(
        state_changes,
        partition_cols,
        order_cols,
        version=running_count(~col("state.deleted")),
        valid_to=next_value("changed_at"),
    )
    history = versions.where("NOT state.deleted").selectExpr(
        "party_id",
        "int(version) AS version",
        *(f"state.{name}" for name in PARTY_FIELDS),
        "changed_at AS valid_from",
        "valid_to",
    )
    return store_table(
        history, resolve_output_folder(spark, output, "register"), "party_history"
    )
