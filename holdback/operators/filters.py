"""Projections and row filters, written so that Spark can push them down to the scan."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, preserving its order."""
    return df.selectExpr(
        *(f"`{column}` AS `{name}`" for column, name in mapping.items())
    )


def with_constants(
    df: DataFrame, values: Mapping[str, tuple[object, str]]
) -> DataFrame:
    """Add a literal column for each ``name: (value, type)``."""
    return df.withColumns(
        {name: lit(value).cast(dtype) for name, (value, dtype) in values.items()}
    )


def filter_equal(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows where every given column equals its given value."""
    for column, value in values.items():
        df = df.where(col(column) == value)
    return df


def filter_range(df: DataFrame, column: Column | str, low: int, high: int) -> DataFrame:
    """Keep rows whose value is between ``low`` and ``high``, inclusive."""
    value = col(column) if isinstance(column, str) else column
    return df.where(value == low if low == high else value.between(low, high))


def filter_present(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in these columns. Unlike ``dropna``, this filter is pushed down."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_account_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Keep rows whose account starts with ``prefix``, i.e. one subtree of the chart of accounts."""
    return df.where(col("account").startswith(prefix))


def filter_leaf_accounts(df: DataFrame, length: int) -> DataFrame:
    """Keep leaf (full-length) account codes, excluding their parent accounts."""
    return df.where(F.length("account") == length)


def exclude_companies(df: DataFrame, company_ids: Iterable[int]) -> DataFrame:
    """Exclude the listed companies. Rows with a null ``company_id`` are kept."""
    company_id = col("company_id")
    return df.where(company_id.isNull() | ~company_id.isin(list(company_ids)))


def drop_zero_balances(df: DataFrame) -> DataFrame:
    """Drop rows with a zero balance. Null balances are kept because they need investigation."""
    return df.where("balance IS DISTINCT FROM 0")


def filter_nonzero_totals(df: DataFrame) -> DataFrame:
    """Keep rows whose total balance is neither null nor zero."""
    return df.where("balance <> 0")
