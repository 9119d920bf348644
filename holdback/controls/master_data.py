"""Referential integrity checks against master data, and column profiling of the fact tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    isnull,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    translate,
    when,
)

from holdback.functions.money import total
from holdback.operators.filters import filter_present
from holdback.operators.joins import attach_account_rules
from holdback.operators.lines import filter_leaf_tax_rows
from holdback.operators.sizing import broadcast_if_small
from holdback.schemas import ACCOUNT_KEY, LEDGER_KEY, SUBACCOUNT_KEY
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger

PROFILED_COLUMNS = {
    "movements": (*LEDGER_KEY, "amount"),
    "balances": (*LEDGER_KEY, "opening", "closing"),
}


def unruled_accounts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    max_distance: int = 3,
) -> DataFrame:
    """Return withholding accounts that match no tax rule, with the amount withheld on each.

    The detail report drops these accounts. The rule with the closest description is suggested if
    its Levenshtein distance is at most ``max_distance``.
    """
    ledger = open_ledger(spark, source)
    account_totals = (
        filter_present(filter_leaf_tax_rows(ledger.movements, settings), "chart_id")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("*").alias("line_count"),
            total(expr("if(amount < 0, -amount, NULL)")).alias("withheld"),
        )
    )
    chart = ledger.accounts.withColumn("in_chart", lit(True))
    problem = (
        when(isnull("in_chart"), "not_in_chart")
        .when(isnull("description"), "no_description")
        .otherwise("no_rule")
    )
    unmatched_accounts = (
        attach_account_rules(account_totals, chart, ledger.tax_rules, "left")
        .where("rule_no IS NULL")
        .select(
            *ACCOUNT_KEY,
            "description",
            problem.alias("problem"),
            "line_count",
            "withheld"
        )
    )
    # Use length as a blocking key: matching descriptions differ in length by at most max_distance.
    description_length = length("description")
    candidate_rules = ledger.tax_rules.select(
        "rule_no",
        _ascii_upper("description").alias("label"),
        explode(
            sequence(
                description_length - max_distance, description_length + max_distance
            )
        ).alias("near_length"),
    )
    edit_distance = levenshtein(_ascii_upper("description"), "label")
    is_fuzzy_match = (description_length == col("near_length")) & (
        edit_distance <= max_distance
    )
    return (
        unmatched_accounts.join(
            broadcast_if_small(candidate_rules), is_fuzzy_match, "left"
        )
        .groupBy(*unmatched_accounts.columns)
        .agg(F.min(struct(edit_distance.alias("distance"), "rule_no")).alias("nearest"))
        .selectExpr(
            *unmatched_accounts.columns,
            "nearest.rule_no AS nearest_rule_no",
            "nearest.distance"
        )
    )


def _ascii_upper(col_name: str) -> Column:
    return translate(col_name, ascii_lowercase, ascii_uppercase)


def orphan_references(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return company, party and account keys in movements or balances that have no master record.

    For an account, ``missing_id`` is the id of the chart it is missing from.
    """
    ledger = open_ledger(spark, source)
    facts = ledger.movements.selectExpr(
        "'movements' AS source_table", *LEDGER_KEY
    ).union(ledger.balances.selectExpr("'balances'", *LEDGER_KEY))
    # Count all three foreign keys in one scan, so only distinct values are joined to master data.
    foreign_keys = {
        "companies": ["company_id"],
        "parties": ["party_id"],
        "accounts": list(ACCOUNT_KEY),
    }
    master_table = coalesce(
        *(when(grouping(key[0]) == 0, name) for name, key in foreign_keys.items())
    )
    grouping_sets = [["source_table", *key] for key in foreign_keys.values()]
    referenced_keys = (
        facts.groupingSets(grouping_sets, "source_table", *SUBACCOUNT_KEY)
        .agg(
            master_table.alias("master_table"),
            count("*").alias("row_count"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .selectExpr(
            "source_table",
            "master_table",
            "coalesce(company_id, party_id, nvl2(account, chart_id, NULL)) AS missing_id",
            "account",
            "row_count",
            "first_period",
            "last_period",
        )
        .where("missing_id IS NOT NULL")
    )
    master_keys = (
        ledger.accounts.selectExpr(
            "'accounts' AS master", "chart_id AS id", "account AS code"
        )
        .union(ledger.companies.selectExpr("'companies'", "company_id", "NULL"))
        .union(ledger.parties.selectExpr("'parties'", "party_id", "NULL"))
    )
    join_condition = expr(
        "master_table = master AND missing_id = id AND account <=> code"
    )
    return referenced_keys.join(master_keys, join_condition, "left_anti")


def ledger_column_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each column the reports use."""
    ledger = open_ledger(spark, source)
    movements_profile, balances_profile = (
        _profile_columns(getattr(ledger, table), columns).select(
            lit(table).alias("source_table"), "*"
        )
        for table, columns in PROFILED_COLUMNS.items()
    )
    return movements_profile.union(balances_profile)


def _profile_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Profile all ``columns`` in one scan, casting values to string only after they are counted."""
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    value_counts = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(column_name.alias("column_name"), count("*").alias("times"))
        .select(
            "column_name",
            coalesce(*(col(name).cast("string") for name in columns)).alias("value"),
            "times",
        )
    )
    # Add a zero-count row per column so that an empty table's columns are still reported.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("times").alias("row_count"),
            expr("sum(if(value IS NULL, times, 0)) AS null_count"),
            count("value").alias("distinct_count"),
            expr("min(nvl2(value, struct(-times, value), NULL)).value AS top_value"),
            expr("max(if(value IS NULL, 0, times)) AS top_count"),
        )
    )
