"""The detail report: tax withheld, base and concept per company, account and third party.

It is built in three steps that other jobs reuse: filter the ledger to a *scope*, aggregate its
movements into report rows with ``aggregate_detail_groups``, and compute tax with ``apply_rules``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from holdback.functions.accounts import account_group
from holdback.functions.money import (
    net_balance,
    reportable_amount,
    signed_withholding,
    taxable_base,
)
from holdback.functions.parties import concept_by_type
from holdback.operators.aggregates import sum_movements
from holdback.operators.filters import (
    drop_zero_balances,
    exclude_companies,
    filter_equal,
    filter_present,
    filter_range,
)
from holdback.operators.joins import (
    attach_account_rules,
    join_balances,
    join_companies,
    join_parties,
    filter_matching_rules,
)
from holdback.operators.lines import filter_leaf_tax_rows
from holdback.operators.merges import merge_companies
from holdback.operators.sizing import (
    hint_shuffle_hash_if_small,
    reads_little,
    get_max_rows_per_task,
    is_auto_broadcastable,
)
from holdback.operators.skew import build_hot_key_predicate, sample_keys
from holdback.schemas import (
    ACCOUNT_KEY,
    DETAIL_HEADERS,
    LEDGER_KEY,
    PARTY_FIELDS,
    TOTAL_TYPE,
)
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import store_table
from holdback.sources.ledger import Ledger, Source, open_ledger
from holdback.storage.scratch import resolve_output_folder

MULTI_PERIOD_COLUMNS = (
    "filer_tax_id",
    "company_id",
    "period",
    "chart_id",
    "account",
    *PARTY_FIELDS,
    "opening",
    "closing",
    "balance",
    "base",
    "withheld",
    "concept",
)


def withholding_detail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the filer's monthly tax withheld, base and concept per company, account and party.

    A row's amount is the absolute value of its opening balance plus the month's movements.
    Zero-balance rows are dropped. Rows with no opening balance are kept, with null amounts, so
    that the missing data is visible.
    """
    period_range = settings.period, settings.period
    return build_detail_for_periods(open_ledger(spark, source), settings, period_range)


def build_detail_for_periods(
    ledger: Ledger, settings: Settings, period_range: tuple[int, int]
) -> DataFrame:
    """Build the filer's detail report for each period in the range."""
    scope = filter_to_filer_scope(ledger, settings, period_range)
    return format_detail_report(
        apply_rules(aggregate_detail_groups(scope), scope), settings
    )


def detail_all_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the detail for every filer and period in the range, with no company excluded or merged.

    Each month includes its own opening balance, so amounts must not be summed across months.
    """
    scope = filter_to_all_filers_scope(open_ledger(spark, source), settings)
    return apply_rules(aggregate_detail_groups(scope), scope).select(
        *MULTI_PERIOD_COLUMNS
    )


def filter_to_filer_scope(
    ledger: Ledger, settings: Settings, period_range: tuple[int, int] | None = None
) -> Ledger:
    """Filter the ledger for the filer's detail, over ``period_range`` or the configured month."""
    start_period, end_period = period_range or (settings.period, settings.period)

    def filter_facts(fact_df: DataFrame) -> DataFrame:
        fact_df = filter_range(
            filter_leaf_tax_rows(fact_df, settings), "period", start_period, end_period
        )
        fact_df = filter_range(fact_df, "company_id", *settings.detail_company_range)
        return exclude_companies(fact_df, settings.detail_excluded)

    return ledger.replace(
        movements=filter_facts(ledger.movements),
        balances=filter_facts(ledger.balances),
        companies=filter_equal(
            ledger.companies, {"filer_tax_id": settings.require_filer()}
        ),
    )


def filter_to_all_filers_scope(ledger: Ledger, settings: Settings) -> Ledger:
    """Filter the ledger to the rows covered by the multi-period detail."""

    def filter_facts(fact_df: DataFrame) -> DataFrame:
        return filter_range(
            filter_leaf_tax_rows(fact_df, settings), "period", *settings.period_range
        )

    return ledger.replace(
        movements=filter_facts(ledger.movements),
        balances=filter_facts(ledger.balances),
        companies=filter_present(ledger.companies, "filer_tax_id"),
    )


def join_movements_to_balances(scope: Ledger, by: Sequence[str] = ()) -> DataFrame:
    """Join each ledger key's movement total to its stored balances, company and party.

    Movements are pre-aggregated, so a hot key is a single row before the join. They are counted
    once per duplicate balance; ``copies`` holds the number of duplicates that a row represents.
    """
    movement_totals_df = scope.movements.groupBy(*LEDGER_KEY, *by).agg(
        F.sum("amount").alias("amount")
    )
    joined_df = _join_counted_balances(movement_totals_df, scope.balances).withColumn(
        "amount", expr("amount * coalesce(copies, 1)").cast(TOTAL_TYPE)
    )
    return join_parties(
        join_companies(joined_df, scope.companies, "inner"), scope.parties
    )


def _join_counted_balances(
    movement_totals_df: DataFrame, balances_df: DataFrame
) -> DataFrame:
    """Join balances with a duplicate count. Only hot keys are pre-aggregated; the rest shuffle once."""
    unit_count_df = balances_df.withColumn("copies", lit(1).cast("long"))
    is_hot_key = build_hot_key_predicate(
        balances_df, LEDGER_KEY, get_max_rows_per_task(balances_df.sparkSession)
    )
    if is_hot_key is None:
        return join_balances(movement_totals_df, unit_count_df)
    hot_counts_df = balances_df.where(is_hot_key).groupBy(*balances_df.columns).count()
    non_hot_joined_df = join_balances(
        movement_totals_df.where(~is_hot_key), unit_count_df.where(~is_hot_key)
    )
    return non_hot_joined_df.union(
        join_balances(movement_totals_df.where(is_hot_key), hot_counts_df)
    )


def aggregate_detail_groups(scope: Ledger, by: Sequence[str] = ()) -> DataFrame:
    """Sum movements into ``moved`` per detail row, also grouping by the movement columns ``by``.

    The sums are additive: results for two sets of movements add up to the result for their union.
    """
    return sum_movements(join_movements_to_balances(_prefilter_facts(scope), by), by=by)


def _prefilter_facts(scope: Ledger) -> Ledger:
    """Drop fact rows for accounts without a rule and out-of-scope companies before any shuffle.

    This uses broadcast semi joins. If a key set is too large, the later joins filter instead.
    """
    account_keys_df = filter_matching_rules(scope.accounts, scope.tax_rules).select(
        *ACCOUNT_KEY
    )
    fact_tables = {"movements": scope.movements, "balances": scope.balances}
    for keys_df in filter(
        reads_little, (account_keys_df, scope.companies.select("company_id"))
    ):
        for name, fact_df in fact_tables.items():
            fact_tables[name] = fact_df.join(
                broadcast(keys_df), keys_df.columns, "left_semi"
            )
    return scope.replace(**fact_tables)


def apply_rules(groups_df: DataFrame, ledger: Ledger) -> DataFrame:
    """Compute the tax for groups whose account has a rule, dropping zero balances."""
    return drop_zero_balances(compute_group_taxes(groups_df, ledger))


def compute_group_taxes(groups_df: DataFrame, ledger: Ledger) -> DataFrame:
    """Compute the balance and tax for groups whose account has a rule, keeping zero balances."""
    with_rules_df = attach_account_rules(groups_df, ledger.accounts, ledger.tax_rules)
    with_balance_df = with_rules_df.withColumn(
        "balance", net_balance(col("moved"), col("opening"))
    )
    return with_tax_columns(
        with_balance_df.withColumn("amount", reportable_amount(col("balance")))
    )


def with_tax_columns(df: DataFrame) -> DataFrame:
    """Add ``base`` and ``withheld`` to rows that have an amount and a rule."""
    amount = col("amount")
    return df.withColumns(
        {
            "base": taxable_base(amount, col("rate")),
            "withheld": signed_withholding(amount, col("sign")),
        }
    )


def with_return_line(df: DataFrame) -> DataFrame:
    """Add ``concept_by_type``, the tax return line that each row is reported on."""
    return_line = concept_by_type(col("concept"), col("party_type"))
    return df.withColumn("concept_by_type", return_line)


def format_detail_report(df: DataFrame, settings: Settings) -> DataFrame:
    """Apply company merges and select the detail report's sixteen columns."""
    return with_return_line(merge_companies(df, settings.merges)).select(
        *DETAIL_HEADERS
    )


def enriched_movements(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write every ledger line with the detail's joins applied, to trace report rows to their lines.

    A line appears once per stored balance for its key, matching how the detail counts it.
    """
    ledger = open_ledger(spark, source)
    lines_df = ledger.movements.select("movement_id", *LEDGER_KEY, "amount")
    key_sample = sample_keys(lines_df, LEDGER_KEY)
    # Run the largest join first, while the rows are narrowest. Join broadcast dimensions last so
    # that their columns are never shuffled.
    lines_df = join_balances(lines_df, ledger.balances, skewed=True, sample=key_sample)
    dimension_joins = [
        (join_companies, ledger.companies),
        (join_parties, hint_shuffle_hash_if_small(ledger.parties)),
    ]
    for join_fn, dimension_df in sorted(
        dimension_joins, key=lambda pair: is_auto_broadcastable(pair[1])
    ):
        lines_df = join_fn(
            lines_df,
            dimension_df,
            skewed=not is_auto_broadcastable(dimension_df),
            sample=key_sample,
        )
    lines_df = attach_account_rules(
        lines_df, ledger.accounts, ledger.tax_rules, "left"
    ).select(
        "movement_id",
        "company_id",
        "company_name",
        "filer_tax_id",
        "chart_id",
        "account",
        account_group("account", settings.group_length).alias("account_group"),
        "description",
        "concept",
        "party_id",
        *PARTY_FIELDS,
        "period",
        "amount",
        "opening",
        "closing",
    )
    root = resolve_output_folder(spark, output, "enriched")
    return store_table(lines_df, root, "enriched_movements", partition_by="period")
