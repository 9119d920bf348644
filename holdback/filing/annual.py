"""Annual documents: withholding certificates for third parties and each filer's statement.

Both are built from movements rather than balances. Remittances are excluded because they would
offset the withheld tax that they settle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    expr,
    inline,
    max_by,
    struct,
    when,
)

from holdback.functions.money import taxable_base, total
from holdback.functions.parties import tax_number
from holdback.functions.periods import fold_year_end, year_period_range
from holdback.operators.filters import (
    filter_leaf_accounts,
    filter_present,
    filter_range,
)
from holdback.operators.joins import attach_account_rules, join_filers, join_parties
from holdback.operators.lines import (
    deduplicate_excluding_vouchers,
    find_remittance_vouchers,
    filter_tax_rows,
)
from holdback.operators.ordered import with_window_measures, running_count
from holdback.operators.sizing import broadcast_if_small
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import store_table
from holdback.sources.ledger import Ledger, Source, open_ledger
from holdback.storage.scratch import resolve_output_folder


def _filter_annual_tax_lines(movements: DataFrame, settings: Settings) -> DataFrame:
    year_movements = filter_range(
        movements, "period", *year_period_range(settings.tax_year)
    )
    return filter_present(
        filter_tax_rows(year_movements, settings), "company_id", "amount"
    )


def compute_certified_amounts(ledger: Ledger, settings: Settings) -> DataFrame:
    """Return the tax year's nonzero ``withheld`` totals per company, party and rule."""
    lines = filter_leaf_accounts(
        _filter_annual_tax_lines(ledger.movements, settings), settings.leaf_length
    )
    lines_with_rules = attach_account_rules(lines, ledger.accounts, ledger.tax_rules)
    remittances = find_remittance_vouchers(ledger.movements, settings)
    return (
        deduplicate_excluding_vouchers(
            lines_with_rules, remittances, "company_id", "party_id", "rule_no", "amount"
        )
        .groupBy("company_id", "party_id", "rule_no")
        .agg(total(-col("amount")).alias("withheld"))
        .where("withheld <> 0")
    )


def withholding_certificates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the tax year's withholding certificates, with one row per company, party and rule.

    Certificates are numbered consecutively from 1 within each company, ordered by party id.
    """
    ledger = open_ledger(spark, source)
    # Keep one row per certificate until it is numbered. The array has at most one entry per rule.
    certificates = (
        compute_certified_amounts(ledger, settings)
        .groupBy("company_id", "party_id")
        .agg(
            collect_list(struct("rule_no", "withheld")).alias("entries"),
            total("withheld").alias("certificate_total"),
        )
    )
    certificates_with_parties = join_parties(certificates, ledger.parties, "inner")
    certificate_lines = (
        with_window_measures(
            certificates_with_parties,
            ["company_id"],
            ["party_id"],
            certificate_no=running_count(),
        )
        .select("*", inline("entries"))
        .join(broadcast_if_small(ledger.tax_rules), "rule_no")
        .select(
            "company_id",
            "certificate_no",
            "party_id",
            "party_tax_id",
            "party_name",
            "rule_no",
            "concept",
            "rate",
            taxable_base(col("withheld"), col("rate")).alias("base"),
            "withheld",
            "certificate_total",
        )
    )
    output_dir = resolve_output_folder(spark, output, "certificates")
    return store_table(
        certificate_lines, output_dir, f"certificates/tax_year={settings.tax_year}"
    )


def annual_party_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the year's tax by quarter per filer and party tax id, across the filer's companies.

    Tax withheld from parties without a valid tax id is reported under the id '0'.
    """
    ledger = open_ledger(spark, source)
    quarter_cols = ("q1", "q2", "q3", "q4")
    quarter = ceil(fold_year_end(col("period")) % 100 / 3)
    lines = _filter_annual_tax_lines(ledger.movements, settings)
    remittances = find_remittance_vouchers(ledger.movements, settings)
    party_totals = (
        deduplicate_excluding_vouchers(
            lines, remittances, "company_id", "party_id", "period", "amount"
        )
        .groupBy("company_id", "party_id")
        .agg(
            *(
                total(when(quarter == quarter_no, -col("amount"))).alias(name)
                for quarter_no, name in enumerate(quarter_cols, start=1)
            )
        )
    )
    party_lookup = ledger.parties.select(
        "party_id",
        col("party_id").alias("known_id"),
        tax_number("party_tax_id").alias("tax_id"),
        "party_name",
    )
    return (
        join_filers(party_totals, ledger.companies)
        .join(party_lookup, "party_id", "left")
        .fillna({"tax_id": "0"})
        .groupBy("filer_tax_id", "tax_id")
        .agg(
            max_by("party_name", "known_id").alias("party_name"),
            count_distinct("company_id").alias("company_count"),
            *(total(name).alias(name) for name in quarter_cols),
            total(expr(" + ".join(quarter_cols))).alias("withheld"),
        )
    )
