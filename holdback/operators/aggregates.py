"""Aggregations for the three reports. Each is partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from holdback.functions.accounts import account_group
from holdback.functions.money import total
from holdback.operators.filters import filter_present
from holdback.schemas import PARTY_FIELDS, TOTAL_TYPE

# The detail report groups parties by their attributes rather than their id. Two party records
# that match on all of these keys collapse into one row, whose opening balance is counted once.
DETAIL_GROUP_KEYS = (
    "filer_tax_id",
    "company_id",
    "company_name",
    "period",
    "chart_id",
    "account",
    *PARTY_FIELDS,
    "opening",
    "closing",
)
PAYABLES_GROUP_KEYS = ("party_tax_id", "party_name", "account")


def sum_closing_balances(balances: DataFrame, group_length: int) -> DataFrame:
    """Sum the closing ``balance`` by company, period and account group, over charts and parties."""
    group = account_group("account", group_length).alias("account_group")
    return balances.groupBy("company_id", "period", group).agg(
        F.sum("closing").cast(TOTAL_TYPE).alias("balance")
    )


def sum_movements(
    df: DataFrame, amount: str = "amount", by: Sequence[str] = ()
) -> DataFrame:
    """Sum amounts into ``moved`` per detail report row. The sum is null if all amounts are null."""
    return df.groupBy(*DETAIL_GROUP_KEYS, *by).agg(
        F.sum(amount).cast(TOTAL_TYPE).alias("moved")
    )


def sum_payables(lines: DataFrame) -> DataFrame:
    """Compute ``amount`` and ``line_count`` per vendor and account, excluding null group keys."""
    return (
        filter_present(lines, *PAYABLES_GROUP_KEYS)
        .groupBy(*PAYABLES_GROUP_KEYS)
        .agg(count("*").alias("line_count"), total("amount").alias("amount"))
    )


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column as a DataFrame for use in a join."""
    return df.select(column).distinct()
