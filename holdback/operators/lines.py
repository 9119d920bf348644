"""Ledger line filters and deduplication shared by filings, controls and analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from holdback.operators.aggregates import distinct_keys
from holdback.operators.filters import filter_account_prefix, filter_leaf_accounts
from holdback.operators.joins import attach_account_rules
from holdback.operators.sizing import prepare_skew_join_lookup
from holdback.operators.skew import group_in_sized_partitions
from holdback.settings import Settings
from holdback.sources.ledger import Ledger


def filter_tax_rows(facts: DataFrame, settings: Settings) -> DataFrame:
    """Keep the movements or balances of withholding accounts."""
    return filter_account_prefix(facts, settings.account_prefix)


def filter_leaf_tax_rows(facts: DataFrame, settings: Settings) -> DataFrame:
    """Keep the movements or balances of leaf (full-length) withholding accounts."""
    return filter_leaf_accounts(filter_tax_rows(facts, settings), settings.leaf_length)


def get_withholdings(movements: DataFrame, settings: Settings) -> DataFrame:
    """Return lines that credit a withholding account, with the positive amount as ``withheld``."""
    return (
        filter_tax_rows(movements, settings)
        .where("amount < 0")
        .selectExpr("*", "-amount AS withheld")
    )


def get_withholdings_with_rules(ledger: Ledger, settings: Settings) -> DataFrame:
    """Return the withholdings on leaf accounts, inner joined to their tax rules."""
    lines = filter_leaf_accounts(
        get_withholdings(ledger.movements, settings), settings.leaf_length
    )
    return attach_account_rules(lines, ledger.accounts, ledger.tax_rules)


def deduplicate_lines(movements: DataFrame, *columns: str) -> DataFrame:
    """Select ``movement_id`` and the given columns, dropping duplicates of redelivered lines.

    Duplicates are identical in every column, so a plain ``distinct`` removes them. Only the
    selected columns are shuffled, and rows are distributed evenly regardless of company or party.
    The number of tasks scales with the ledger, so task size stays bounded.
    """
    lines = movements.select("movement_id", *columns)
    return group_in_sized_partitions(
        lines, ["movement_id"], DataFrame.distinct, DataFrame.distinct
    )


def aggregate_distinct_lines(
    movements: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *aggregations: Column
) -> DataFrame:
    """Aggregate the output of :func:`deduplicate_lines` by high-cardinality keys.

    Intended for keys whose cardinality grows with the ledger. Duplicates of a line share its key,
    so a single shuffle by that key serves both the deduplication and the aggregation.
    """

    def aggregate(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*keys).agg(*aggregations)

    return group_in_sized_partitions(
        movements.select("movement_id", *keys, *columns),
        keys,
        together=lambda lines: aggregate(lines.distinct()),
        scattered=lambda lines: aggregate(deduplicate_lines(lines, *keys, *columns)),
    )


def find_vouchers_by_account_prefix(movements: DataFrame, prefix: str) -> DataFrame:
    """Return a join lookup of the voucher ids with a movement on any account under ``prefix``."""
    return prepare_skew_join_lookup(
        distinct_keys(filter_account_prefix(movements, prefix), "voucher_id")
    )


def find_remittance_vouchers(movements: DataFrame, settings: Settings) -> DataFrame:
    """Return the ids of vouchers that remit tax to the authority, i.e. those with a bank line."""
    return find_vouchers_by_account_prefix(movements, settings.bank_prefix)


def deduplicate_excluding_vouchers(
    lines: DataFrame, vouchers: DataFrame, *columns: str
) -> DataFrame:
    """Like :func:`deduplicate_lines`, but exclude the lines of the given vouchers.

    Deduplication runs before the join, because duplicates compress so well that Spark would not
    detect them as a skewed join key.
    """
    deduplicated = deduplicate_lines(lines, "voucher_id", *columns)
    return deduplicated.join(vouchers, "voucher_id", "left_anti").drop("voucher_id")
