"""Streaming jobs that ingest the ledger and incrementally update its reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from holdback.functions.money import round_to_thousand, total
from holdback.functions.periods import utc_date
from holdback.maintenance.detail_store import DetailStore, create_monthly_store
from holdback.maintenance.register import STATE_COLUMNS, updates_to_states
from holdback.operators.filters import filter_present
from holdback.operators.joins import join_filers
from holdback.operators.lines import get_withholdings_with_rules, filter_tax_rows
from holdback.plans.detail import filter_to_filer_scope
from holdback.plans.summary import filter_summary_accounts
from holdback.schemas import LEDGER_KEY, PARTY_FIELDS, TABLE_SCHEMAS
from holdback.storage.tables import Step
from holdback.streaming.base import BatchLog, RunningAggregate, StreamJob

WEEK_DAYS = 7


class MovementIngest(StreamJob):
    """Appends each withholding line exactly once to a table partitioned by batch and period.

    Duplicates can arrive arbitrarily late. To avoid keeping every ID in the state store
    indefinitely, each batch is deduplicated against the earlier batches in the table itself.
    """

    name = "movement_ingest"
    input_table = "movements"

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.root}/table", TABLE_SCHEMAS[self.input_table]
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return filter_tax_rows(stream_df, self.settings).writeStream.foreachBatch(
            self._apply
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        periods, min_id, max_id = batch_df.agg(
            collect_set("period"), F.min("movement_id"), F.max("movement_id")
        ).first()
        # Duplicates share the original's period and ID, so these filters prune most of the table.
        history_df = (
            self._table()
            .read(before=batch_id)
            .where(col("period").isin(periods) | isnull("period"))
            .where(col("movement_id").between(lit(min_id), lit(max_id)))
        )
        new_df = (
            batch_df.distinct()
            .join(history_df, "movement_id", "left_anti")
            .hint("rebalance", "period")
        )
        self._table().write(new_df, batch_id, partition_by="period")


class LiveDetail(StreamJob):
    """Maintains the month's ``withholding_detail`` by applying each batch to the detail store."""

    name = "live_detail"
    input_table = "movements"

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Only filters and projections applied before foreachBatch can be pushed down to the scan.
        lines_df = filter_to_filer_scope(
            self.ledger.replace(movements=stream_df), self.settings
        ).movements
        return lines_df.select(*LEDGER_KEY, "amount").writeStream.foreachBatch(
            self._apply
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store().apply(batch_df, Step(self.name, batch_id))

    def _store(self) -> DetailStore:
        return create_monthly_store(self.ledger, self.settings, self.root)

    def read(self) -> DataFrame:
        return self._store().read()


class LiveSummary(RunningAggregate):
    """Maintains each company's balance for all filers and periods as balance rows arrive.

    The state holds the exact sum, so rounding is applied once to the total rather than per batch.
    """

    name = "live_summary"
    input_table = "balances"
    keys = ("company_id", "period")
    remove_if = "exact = 0"

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        balances_df = filter_present(
            filter_summary_accounts(stream_df, self.settings), *self.keys
        )
        totals_df = balances_df.groupBy(*self.keys).agg(total("closing").alias("exact"))
        filer_totals_df = join_filers(totals_df, self.ledger.companies)
        return filer_totals_df.withColumn("balance", round_to_thousand(col("exact")))

    def read(self) -> DataFrame:
        return super().read().drop("exact")


class DailyWithholding(RunningAggregate):
    """Aggregates tax withheld per concept and UTC posting day, with a trailing seven-day total.

    A late line updates its posting day and the following six days.
    """

    name = "daily_withholding"
    input_table = "movements"
    keys = ("concept", "posting_day")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        is_same_day = col("days_later") == 0
        return (
            get_withholdings_with_rules(
                self.ledger.replace(movements=stream_df), self.settings
            )
            .withColumn("days_later", explode(lit(list(range(WEEK_DAYS)))))
            .withColumn("posting_day", date_add(utc_date("posted_at"), "days_later"))
            .groupBy(*self.keys)
            .agg(
                count_if(is_same_day).alias("line_count"),
                total(when(is_same_day, col("withheld"))).alias("withheld"),
                total("withheld").alias("week_withheld"),
            )
        )


class PartyLatestState(RunningAggregate):
    """Tracks each party's latest update by event time rather than arrival order.

    Deleted parties are kept as tombstones so that an older, late update cannot restore them.
    """

    name = "party_latest_state"
    input_table = "party_updates"
    keys = ("party_id",)

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            updates_to_states(stream_df.dropDuplicates(["update_id"]))
            .groupBy("party_id")
            .agg(
                F.max(struct(*STATE_COLUMNS)).alias("last"),
                count("*").alias("update_count"),
            )
            .select("party_id", "last.*", "update_count")
            .select(
                "party_id",
                "update_id",
                "changed_at",
                "deleted",
                *PARTY_FIELDS,
                "update_count",
            )
        )
