"""Joins between the ledger's fact tables and its master tables.

The chart of accounts and the rules are broadcast if they pass a size check. Companies, parties and
balances grow with the ledger, so Spark chooses their join strategy. Unaggregated facts may have hot
keys and are joined with ``skewed=True``. When chaining skewed joins, pass the same ``sample`` of
the fact keys to each, so that no join recomputes the ones upstream of it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from holdback.functions.parties import recode_party_type, tax_number
from holdback.operators.filters import filter_equal, filter_present
from holdback.operators.sizing import prepare_skew_join_lookup, broadcast_if_small
from holdback.operators.skew import KeySample, join_skewed
from holdback.schemas import ACCOUNT_KEY, PARTY_FIELDS, SUBACCOUNT_KEY


def join_parties(
    facts: DataFrame,
    parties: DataFrame,
    how: str = "left",
    *,
    skewed: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add each party's tax id, name and type."""
    party_lookup = parties.select("party_id", *PARTY_FIELDS)
    return _join(facts, party_lookup, ["party_id"], how, skewed, sample)


def join_companies(
    facts: DataFrame,
    companies: DataFrame,
    how: str = "left",
    *,
    skewed: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add each company's name and filer tax id."""
    company_lookup = companies.select("company_id", "company_name", "filer_tax_id")
    return _join(facts, company_lookup, ["company_id"], how, skewed, sample)


def join_filers(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``filer_tax_id``, keeping only the rows of companies that have a filer."""
    filers = filter_present(companies, "filer_tax_id").select(
        "company_id", "filer_tax_id"
    )
    return facts.join(filers, "company_id")


def join_accounts(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each account's description from its own chart of accounts."""
    return facts.join(broadcast_if_small(accounts), list(ACCOUNT_KEY), "left")


def join_balances(
    movements: DataFrame,
    balances: DataFrame,
    *,
    skewed: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Left join each row to every stored balance with the same key. Null keys never match."""
    # A sort-merge join sorts in key order, so the output is ready to be written by period.
    return _join(
        movements, balances, ["period", *SUBACCOUNT_KEY], "left", skewed, sample
    )


def _join(
    facts: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: str,
    skewed: bool,
    sample: KeySample | None,
) -> DataFrame:
    return (
        join_skewed(facts, other, keys, how, sample)
        if skewed
        else facts.join(other, keys, how)
    )


def filter_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep rows whose description exactly matches that of a rule."""
    return df.join(broadcast_if_small(rules), "description", "left_semi")


def attach_rules(df: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Add the number, rate, sign and concept of the rule whose description matches exactly."""
    return df.join(broadcast_if_small(rules), "description", how)


def attach_account_rules(
    facts: DataFrame, accounts: DataFrame, rules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each account's description and the rule that matches it."""
    return attach_rules(join_accounts(facts, accounts), rules, how)


def lookup_party_types(
    parties: DataFrame, tax_ids: DataFrame | None = None
) -> DataFrame:
    """Return the parties that can match a spreadsheet tax id, with that id and their recoded type.

    If given, ``tax_ids`` restricts the result to the ids in its ``party_tax_id`` column.
    """
    normalized = parties.select(
        tax_number("party_tax_id").alias("party_tax_id"),
        "party_id",
        recode_party_type(col("party_type")).alias("party_type"),
    )
    if tax_ids is None:
        return filter_present(normalized, "party_tax_id")
    return normalized.join(
        prepare_skew_join_lookup(tax_ids), "party_tax_id", "left_semi"
    )


def lookup_descriptions(
    accounts: DataFrame, chart_id: int, codes: DataFrame | None = None
) -> DataFrame:
    """Return one chart's accounts and their descriptions, restricted to ``codes`` if given."""
    descriptions = filter_equal(accounts, {"chart_id": chart_id}).select(
        "account", "description"
    )
    return (
        descriptions
        if codes is None
        else descriptions.join(codes, "account", "left_semi")
    )


def enrich_with_latest(
    df: DataFrame, lookup: DataFrame, key: str, value: str, order_by: str
) -> DataFrame:
    """Add a column from a lookup table that may have duplicate keys, without join fan-out.

    For each key, the lookup row with the greatest ``order_by`` is used, even if its value is null.
    """
    latest = lookup.groupBy(key).agg(max_by(value, order_by).alias(value))
    return df.join(prepare_skew_join_lookup(latest), key, "left")
