"""Streaming checks that compare each incoming line with earlier lines, with no lookback limit.

History is stored in a table rather than in Spark's state store. The state store sends all rows
for a key to one task, whereas joining with a table lets Spark split a skewed key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lag,
    lead,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from holdback.operators.filters import filter_present
from holdback.operators.lines import get_withholdings
from holdback.operators.sizing import prepare_skew_join_lookup
from holdback.schemas import MONEY_TYPE, SUBACCOUNT_KEY
from holdback.storage.scratch import materialize, temporary_tables
from holdback.storage.tables import KeyedTable, Step
from holdback.streaming.base import BatchLog, StreamJob
from holdback.streaming.lookback import prune_to_ranges

DUPLICATE_POSTING_KEY = [*SUBACCOUNT_KEY, "withheld"]
BURST_KEY = [*DUPLICATE_POSTING_KEY, "first_at"]
# Session gap: the time between consecutive lines that ends a burst, in microseconds.
BURST_GAP_MICROS = timedelta(hours=72) // timedelta(microseconds=1)
# Smaller voucher ID gaps are far below a 20,000-row Parquet page, the minimum a scan can skip.
VOUCHER_BUCKET_SIZE = 1000


class VoucherTaxMatch(StreamJob):
    """Joins tax and expense lines by voucher, appending each pair once both lines have arrived."""

    name = "voucher_tax_match"
    input_table = "movements"

    def read(self) -> DataFrame:
        return self._pairs().read()

    def _pairs(self) -> BatchLog:
        schema = (
            "tax_movement_id bigint, expense_movement_id bigint, voucher_id bigint,"
            f" withheld {MONEY_TYPE}, expense {MONEY_TYPE}, applied_rate double"
        )
        return BatchLog(self.spark, f"{self.root}/table", schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_tax = col("account").startswith(self.settings.account_prefix)
        is_expense = col("account").startswith(self.settings.expense_prefix)
        lines_df = stream_df.where((is_tax | is_expense) & (col("amount") != 0))
        lines_df = lines_df.select(
            "movement_id", "voucher_id", "amount", is_tax.alias("is_tax")
        )
        return lines_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        line_log = BatchLog(self.spark, f"{self.root}/lines", batch_df.schema)
        with temporary_tables(self.spark):
            deduped_df, history_df = batch_df.distinct(), line_log.read(before=batch_id)
            # The first batch, often a full backlog, has no history to compare against.
            if batch_id > 0:
                incoming_df = materialize(deduped_df)
                history_df = materialize(
                    _filter_to_batch_vouchers(history_df, incoming_df)
                )
                deduped_df = incoming_df.join(history_df, "movement_id", "left_anti")
            # Sorting by is_tax lets a scan for one line type skip the other type's Parquet pages.
            new_df = line_log.write(
                deduped_df.sortWithinPartitions("is_tax", "voucher_id"), batch_id
            )
            pairs_df = _join_tax_to_expenses(
                new_df, history_df.unionByName(new_df)
            ).union(_join_tax_to_expenses(history_df, new_df))
            self._pairs().write(pairs_df, batch_id)


def _filter_to_batch_vouchers(log_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    vouchers_df = batch_df.selectExpr(
        "voucher_id", "voucher_id AS since", "voucher_id AS until"
    )
    # Voucher IDs are roughly chronological, so range pruning skips most older files.
    pruned_df = prune_to_ranges(log_df, "voucher_id", vouchers_df, VOUCHER_BUCKET_SIZE)
    voucher_ids_df = prepare_skew_join_lookup(
        vouchers_df.select("voucher_id").distinct()
    )
    return pruned_df.join(voucher_ids_df, "voucher_id", "left_semi")


def _join_tax_to_expenses(
    tax_source_df: DataFrame, expense_source_df: DataFrame
) -> DataFrame:
    taxes_df = tax_source_df.where("is_tax").selectExpr(
        "voucher_id", "movement_id AS tax_movement_id", "-amount AS withheld"
    )
    expenses_df = expense_source_df.where("NOT is_tax").selectExpr(
        "voucher_id", "movement_id AS expense_movement_id", "amount AS expense"
    )
    rate = expr("double(withheld) / double(expense)")
    return taxes_df.join(expenses_df, "voucher_id").withColumn("applied_rate", rate)


class DoublePostingAlerts(StreamJob):
    """Flags the same withholding posted in multiple vouchers, each within 72 hours of the last.

    Lines are sessionized into bursts. Each batch recomputes only the bursts its lines can affect
    and reads history only for those time ranges. An alert is retracted when a late line changes its
    start time or merges it into another. Timestamps are stored as epoch microseconds so that
    Parquet scans can skip whole files.
    """

    name = "double_posting_alerts"
    input_table = "movements"

    def read(self) -> DataFrame:
        timestamp_cols = {
            name: timestamp_micros(name) for name in ("first_at", "last_at")
        }
        return (
            self._bursts().read().where("voucher_count > 1").withColumns(timestamp_cols)
        )

    def _bursts(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/table", BURST_KEY)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = filter_present(
            get_withholdings(stream_df, self.settings), *SUBACCOUNT_KEY
        )
        posted_at_micros = unix_micros("posted_at").alias("at")
        lines_df = lines_df.select(
            *DUPLICATE_POSTING_KEY, posted_at_micros, "voucher_id"
        )
        return lines_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        burst_table = self._bursts()
        step = Step(self.name, batch_id)
        if burst_table.has_applied(step):
            return
        line_log = BatchLog(self.spark, f"{self.root}/lines", batch_df.schema)
        new_df = line_log.write(
            batch_df.distinct().sortWithinPartitions("at"), batch_id
        )
        if not burst_table.exists():
            burst_table.upsert(_sessionize_bursts(new_df), step)
            return
        with temporary_tables(self.spark):
            ranges_df = materialize(
                _aggregate_time_range(
                    new_df, f"at - {BURST_GAP_MICROS}", f"at + {BURST_GAP_MICROS}"
                )
            )
            affected_df = materialize(
                burst_table.read(matching=ranges_df.select(*DUPLICATE_POSTING_KEY))
                .join(ranges_df, DUPLICATE_POSTING_KEY)
                .where("first_at <= until AND last_at >= since")
                .selectExpr(
                    *DUPLICATE_POSTING_KEY, "first_at AS since", "last_at AS until"
                )
            )
            # Sessionization reads its input twice, so materialize it to scan the log only once.
            history_df = materialize(
                _filter_to_time_ranges(
                    line_log.read(before=batch_id), ranges_df.union(affected_df)
                )
            )
            recomputed_df = _sessionize_bursts(
                new_df.union(history_df.select(*new_df.columns))
            )
            stale_keys_df = affected_df.selectExpr(
                *DUPLICATE_POSTING_KEY, "since AS first_at"
            )
            burst_table.upsert(
                recomputed_df.join(stale_keys_df, BURST_KEY, "full"),
                step,
                "last_at IS NULL",
            )


def _aggregate_time_range(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
    return df.groupBy(*DUPLICATE_POSTING_KEY).agg(
        expr(f"min({start_expr}) AS since"), expr(f"max({end_expr}) AS until")
    )


def _filter_to_time_ranges(log_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the lines within any time range for their key, once each even if ranges overlap."""
    pruned_df = prune_to_ranges(log_df, "at", ranges_df, BURST_GAP_MICROS)
    key_conditions = [
        pruned_df[name] == ranges_df[name] for name in DUPLICATE_POSTING_KEY
    ]
    return pruned_df.join(
        ranges_df, [*key_conditions, expr("at BETWEEN since AND until")], "left_semi"
    )


def _sessionize_bursts(lines_df: DataFrame) -> DataFrame:
    """Sessionize lines into bursts, omitting those with a single voucher and a single timestamp.

    Lines are bucketed into time slots as wide as the session gap, so a slot never spans two bursts.
    The window then runs over one row per slot, regardless of how many lines a key has.
    """
    slot_key = [*DUPLICATE_POSTING_KEY, "slot"]
    bucketed_df = lines_df.withColumn(
        "slot", expr(f"at - pmod(at, {BURST_GAP_MICROS})")
    )
    window = Window.partitionBy(*DUPLICATE_POSTING_KEY).orderBy("slot")
    merges_with_prev = col("opens") - lag("closes").over(window) < BURST_GAP_MICROS
    merges_with_next = lead("opens").over(window) - col("closes") < BURST_GAP_MICROS
    burst_starts_df = (
        bucketed_df.groupBy(*slot_key)
        .agg(
            F.min("at").alias("opens"),
            F.max("at").alias("closes"),
            expr("min(voucher_id) < max(voucher_id) OR min(at) < max(at) AS mixed"),
        )
        .withColumns({"follows": merges_with_prev, "goes_on": merges_with_next})
        .withColumn("first_at", expr("max(if(follows, NULL, opens))").over(window))
        # Filter out isolated lines, which make up nearly all of the input.
        .where("mixed OR follows OR goes_on")
    )
    return (
        bucketed_df.join(prepare_skew_join_lookup(burst_starts_df), slot_key)
        .groupBy(*BURST_KEY)
        .agg(
            F.max("at").alias("last_at"),
            count_distinct("voucher_id").alias("voucher_count"),
        )
    )
