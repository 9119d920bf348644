"""Jobs that run a single report step over a whole table.

Use them to debug an incorrect figure by inspecting one step's output in isolation. Each function
applies the corresponding operator, which usually has the same name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from holdback.functions import accounts, money, parties
from holdback.operators import aggregates, filters, joins, merges
from holdback.operators.lines import filter_tax_rows
from holdback.plans.detail import join_movements_to_balances
from holdback.plans.payables import normalize_payables, get_payables_constants
from holdback.plans.payables_inbox import INPUT_HEADERS, TITLE_ROWS
from holdback.schemas import DETAIL_HEADERS, LEDGER_KEY
from holdback.settings import DEFAULTS, Settings
from holdback.sinks import datasets
from holdback.sinks import workbooks as workbook_sink
from holdback.sources import inbox, workbooks
from holdback.sources.ledger import Ledger, Source, open_ledger
from holdback.storage.scratch import resolve_output_folder

LINE_COLUMNS = ("movement_id", *LEDGER_KEY, "amount")
PARTIES_PER_WORKBOOK = 50_000


def _select_movement_lines(ledger: Ledger) -> DataFrame:
    return ledger.movements.select(*LINE_COLUMNS)


def _move_columns_first(
    df: DataFrame, columns: tuple[str, ...] = LINE_COLUMNS
) -> DataFrame:
    return df.select(*columns, *df.drop(*columns).columns)


def select_files(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the inbox files that the payables job selects."""
    files_df = open_ledger(spark, source).inbox_files
    return inbox.select_files(files_df, settings.payables_file_marker).drop(
        "file_bytes"
    )


def workbook_scan(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the payables cells of every inbox file as raw text, regardless of file name."""
    files_df = open_ledger(spark, source).inbox_files
    cells_df = workbooks.workbook_scan(
        files_df, settings.payables_sheet, TITLE_ROWS, INPUT_HEADERS
    )
    return cells_df.withColumns({name: col(name)["text"] for name in INPUT_HEADERS})


def write_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the month's balances as CSV audit evidence for the tax return, and read them back."""
    balances_df = filter_equal(spark, source, settings)
    root = resolve_output_folder(spark, output, "steps")
    datasets.write_reports({"balances": balances_df}, root, settings.period, "csv")
    return datasets.read_report(
        spark, root, "balances", settings.period, balances_df.schema, "csv"
    )


def write_workbooks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Hash-partition the parties table into workbooks of manageable size, and read them back."""
    parties_df = open_ledger(spark, source).parties
    books = parties_df.count() // PARTIES_PER_WORKBOOK + 1
    partitioned_df = parties_df.withColumn("part", pmod(xxhash64("party_id"), books))
    sheet = workbook_sink.Sheet(
        "parties", partitioned_df, {column: column for column in parties_df.columns}
    )
    folder = f"{resolve_output_folder(spark, output, 'steps')}/parties"
    books = workbook_sink.write_workbooks([sheet], "part", folder, "parties")
    return workbooks.read_saved_sheets(books, {sheet.name: parties_df.schema}).select(
        "parties.*"
    )


def project(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the detail columns present in movements, using the report's order and headers."""
    lines_df = open_ledger(spark, source).movements
    return filters.project(
        lines_df, {c: h for c, h in DETAIL_HEADERS.items() if c in lines_df.columns}
    )


def with_constants(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the report's constant company, period, chart and opening columns to payables lines."""
    return filters.with_constants(
        open_ledger(spark, source).payables, get_payables_constants(settings)
    )


def filter_equal(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter balances to the month being closed."""
    return filters.filter_equal(
        open_ledger(spark, source).balances, {"period": settings.period}
    )


def filter_range(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter balances to accounts whose numeric value is in the summary's range."""
    balances_df = open_ledger(spark, source).balances
    account_number = accounts.account_number(col("account"))
    return filters.filter_range(
        balances_df, account_number, *settings.summary_account_range
    )


def filter_account_prefix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter ledger lines to withholding accounts."""
    lines_df = _select_movement_lines(open_ledger(spark, source))
    return filters.filter_account_prefix(lines_df, settings.account_prefix)


def filter_leaf_accounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter ledger lines to leaf (full-length) accounts."""
    return filters.filter_leaf_accounts(
        _select_movement_lines(open_ledger(spark, source)), settings.leaf_length
    )


def exclude_companies(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop the balances of companies excluded from the summary."""
    return filters.exclude_companies(
        open_ledger(spark, source).balances, settings.summary_excluded
    )


def drop_zero_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored balances whose closing value is nonzero or null."""
    balances_df = open_ledger(spark, source).balances
    return filters.drop_zero_balances(
        balances_df.withColumnRenamed("closing", "balance")
    )


def join_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Join each ledger line to its party."""
    ledger = open_ledger(spark, source)
    return _move_columns_first(
        joins.join_parties(_select_movement_lines(ledger), ledger.parties, skewed=True)
    )


def join_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Join each ledger line to its company."""
    ledger = open_ledger(spark, source)
    return _move_columns_first(
        joins.join_companies(
            _select_movement_lines(ledger), ledger.companies, skewed=True
        )
    )


def join_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Join each ledger line to its account description."""
    ledger = open_ledger(spark, source)
    return _move_columns_first(
        joins.join_accounts(_select_movement_lines(ledger), ledger.accounts)
    )


def join_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Join each ledger line to every stored balance for its key."""
    ledger = open_ledger(spark, source)
    return _move_columns_first(
        joins.join_balances(
            _select_movement_lines(ledger), ledger.balances, skewed=True
        )
    )


def keep_ruled(spark: SparkSession, source: Source) -> DataFrame:
    """Filter ledger lines to those whose account description matches a tax rule."""
    ledger = open_ledger(spark, source)
    return _move_columns_first(
        joins.filter_matching_rules(join_accounts(spark, ledger), ledger.tax_rules)
    )


def attach_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger lines that match a tax rule, with its rate, sign and concept."""
    ledger = open_ledger(spark, source)
    return _move_columns_first(
        joins.attach_rules(join_accounts(spark, ledger), ledger.tax_rules)
    )


def distinct_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct tax ids in the payables."""
    lines_df = normalize_payables(open_ledger(spark, source).payables)
    return aggregates.distinct_keys(lines_df, "party_tax_id")


def lookup_party_types(spark: SparkSession, source: Source) -> DataFrame:
    """Look up every registered party whose tax id appears in the payables."""
    ledger = open_ledger(spark, source)
    return joins.lookup_party_types(ledger.parties, distinct_keys(spark, ledger))


def lookup_descriptions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the descriptions of the accounts that appear in the payables."""
    ledger = open_ledger(spark, source)
    account_keys_df = aggregates.distinct_keys(
        normalize_payables(ledger.payables), "account"
    )
    chart_id = settings.require_payables_company().chart_id
    return joins.lookup_descriptions(ledger.accounts, chart_id, account_keys_df)


def enrich_last_wins(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each payables line with the party type of the highest party id for its tax id."""
    ledger = open_ledger(spark, source)
    lines_df = normalize_payables(ledger.payables)
    party_types_df = joins.lookup_party_types(ledger.parties)
    return joins.enrich_with_latest(
        lines_df, party_types_df, "party_tax_id", "party_type", "party_id"
    )


def sum_closing_balances(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum closing balances by company, period and account group."""
    balances_df = open_ledger(spark, source).balances
    return aggregates.sum_closing_balances(balances_df, settings.group_length)


def having_nonzero(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the account groups with a nonzero balance."""
    return filters.filter_nonzero_totals(sum_closing_balances(spark, source, settings))


def sum_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Sum ledger lines by the detail's grouping keys, across all accounts and periods."""
    return aggregates.sum_movements(
        join_movements_to_balances(open_ledger(spark, source))
    )


def sum_payables(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payables by vendor and account, with no account filter."""
    return aggregates.sum_payables(
        normalize_payables(open_ledger(spark, source).payables)
    )


def account_group(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the account group to each balance."""
    group_col = accounts.account_group("account", settings.group_length)
    return open_ledger(spark, source).balances.withColumn("account_group", group_col)


def normalize_id(spark: SparkSession, source: Source) -> DataFrame:
    """Add the tax id and account, normalized to the ledger's format, to each payables line."""
    normalized_cols = {
        f"{c}_text": parties.normalize_id(col(c)) for c in ("party_tax_id", "account")
    }
    return open_ledger(spark, source).payables.withColumns(normalized_cols)


def to_money(spark: SparkSession, source: Source) -> DataFrame:
    """Add the amount as a decimal, exact to the cent, to each payables line."""
    return open_ledger(spark, source).payables.withColumn(
        "money", money.to_money(col("amount"))
    )


def net_balance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each withholding key's movement total and net balance per stored opening balance."""
    ledger = open_ledger(spark, source)
    lines_df = filter_tax_rows(ledger.movements, settings)
    movement_totals_df = lines_df.groupBy(*LEDGER_KEY).agg(
        F.sum("amount").alias("moved")
    )
    balance = money.net_balance(col("moved"), col("opening"))
    joined_df = joins.join_balances(movement_totals_df, ledger.balances)
    return _move_columns_first(joined_df, LEDGER_KEY).withColumn("balance", balance)


def reportable_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Add the closing amount, as reported on a tax return, to each balance."""
    amount = money.reportable_amount(col("closing"))
    return open_ledger(spark, source).balances.withColumn("amount", amount)


def round_to_thousand(spark: SparkSession, source: Source) -> DataFrame:
    """Add the closing amount, rounded to thousands, to each balance."""
    rounded = money.round_to_thousand(col("closing"))
    return open_ledger(spark, source).balances.withColumn("rounded", rounded)


def taxable_base(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the taxable base for each ledger line that matches a tax rule."""
    base = money.taxable_base(col("amount"), col("rate"))
    return attach_rules(spark, source).select(
        "movement_id", "amount", "rate", base.alias("base")
    )


def signed_withholding(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the signed withholding for each ledger line that matches a tax rule."""
    withheld = money.signed_withholding(col("amount"), col("sign")).alias("withheld")
    return attach_rules(spark, source).select("movement_id", "amount", "sign", withheld)


def recode_party_type(spark: SparkSession, source: Source) -> DataFrame:
    """Add the recoded type used by the payables report to each party."""
    recoded_type = parties.recode_party_type(col("party_type"))
    return open_ledger(spark, source).parties.withColumn("recoded_type", recoded_type)


def concept_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the tax return line for each ledger line that matches a tax rule."""
    ledger = open_ledger(spark, source)
    return_line = parties.concept_by_type(col("concept"), col("party_type")).alias(
        "concept_by_type"
    )
    with_parties_df = joins.join_parties(attach_rules(spark, ledger), ledger.parties)
    return with_parties_df.select("movement_id", "concept", "party_type", return_line)


def merge_companies(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each company to the id and name it is reported under in the detail."""
    companies_df = open_ledger(spark, source).companies
    with_original_id_df = companies_df.selectExpr(
        "company_id AS original_id", "company_id", "company_name"
    )
    return merges.merge_companies(with_original_id_df, settings.merges)
