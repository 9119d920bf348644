"""Incrementally maintained detail table that merges batches of new and late-arriving lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from holdback.operators.aggregates import (
    DETAIL_GROUP_KEYS,
    distinct_keys,
    sum_movements,
)
from holdback.plans.detail import (
    MULTI_PERIOD_COLUMNS,
    filter_to_all_filers_scope,
    aggregate_detail_groups,
    filter_to_filer_scope,
    format_detail_report,
    compute_group_taxes,
)
from holdback.settings import Settings
from holdback.sources.ledger import Ledger
from holdback.storage.scratch import materialize, temporary_tables
from holdback.storage.tables import KeyedTable, Step


class DetailStore:
    """A detail table partitioned by period, stored with the movement sums it is derived from.

    Previous lines are never re-read: each batch is aggregated separately, and only the affected
    sums and detail rows are written. Settled (zero-balance) rows are deleted from the detail, but
    their sums are retained because later lines must be added to them. ``ledger`` supplies every
    table except the movements.
    """

    def __init__(
        self,
        ledger: Ledger,
        root: str,
        scope: Callable[[Ledger], Ledger],
        formatter: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._ledger = ledger
        self._root = root
        self._scope = scope
        self._layout = formatter

    def read(self) -> DataFrame:
        """Return the detail for all batches applied so far."""
        return self._layout(self._table("detail").read())

    def apply(self, movements: DataFrame, batch_step: Step) -> None:
        """Merge a batch of lines idempotently. A retry only completes any interrupted work."""
        sums = self._table("sums")
        if not sums.has_applied(batch_step):
            self._add(sums, movements, batch_step)
        self._catch_up(sums)

    def _table(self, name: str) -> KeyedTable:
        root = f"{self._root}/{name}"
        return KeyedTable(
            self._ledger.spark, root, DETAIL_GROUP_KEYS, divide_by="period"
        )

    def _add(self, sums: KeyedTable, movements: DataFrame, batch_step: Step) -> None:
        with temporary_tables(self._ledger.spark):
            updates = aggregate_detail_groups(
                self._scope(self._ledger.replace(movements=movements))
            )
            if sums.exists():
                batch_sums = materialize(updates)
                periods = [
                    row.period for row in distinct_keys(batch_sums, "period").collect()
                ]
                existing_sums = sums.read(
                    batch_sums.select(*DETAIL_GROUP_KEYS), periods
                )
                updates = sum_movements(
                    existing_sums.unionByName(batch_sums), amount="moved"
                )
            sums.upsert(updates, batch_step)

    def _catch_up(self, sums: KeyedTable) -> None:
        detail = self._table("detail")
        step = Step("sums", sums.log.version)
        if not detail.has_applied(step):
            changed_sums = sums.changed_since(detail.log.last_applied(step.origin))
            detail.upsert(
                compute_group_taxes(changed_sums, self._ledger),
                step,
                remove_if="balance = 0",
            )


def create_multi_period_store(
    ledger: Ledger, settings: Settings, output_dir: str
) -> DetailStore:
    """Create a store whose output matches ``detail_all_periods``."""
    return DetailStore(
        ledger,
        f"{output_dir}/multi_period_store",
        lambda batch_ledger: filter_to_all_filers_scope(batch_ledger, settings),
        lambda df: df.select(*MULTI_PERIOD_COLUMNS),
    )


def create_monthly_store(
    ledger: Ledger, settings: Settings, output_dir: str
) -> DetailStore:
    """Create a store whose output matches ``withholding_detail``."""
    return DetailStore(
        ledger,
        f"{output_dir}/monthly_store",
        lambda batch_ledger: filter_to_filer_scope(batch_ledger, settings),
        lambda df: format_detail_report(df, settings),
    )
