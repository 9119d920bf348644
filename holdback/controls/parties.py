"""Data quality checks for duplicate third parties and missing or invalid party types and tax ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    max_by,
    posexplode,
    when,
)

from holdback.filing.annual import compute_certified_amounts
from holdback.functions.money import total
from holdback.functions.parties import (
    extract_check_digit,
    compute_check_digit,
    comparable_name,
    lenient_tax_number,
    recode_party_type,
)
from holdback.operators.graphs import connected_components
from holdback.operators.joins import enrich_with_latest, join_parties
from holdback.operators.lines import deduplicate_lines, get_withholdings
from holdback.operators.sizing import prepare_skew_join_lookup
from holdback.schemas import PARTY_FIELDS
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import materialize


def party_tax_id_conflicts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return normalized tax ids shared by several parties, with distinct name and type counts.

    ``last_party_id`` is the record that a lookup by that tax id returns.
    """
    parties = open_ledger(spark, source).parties.withColumns(
        {
            "tax_id": lenient_tax_number("party_tax_id"),
            "party_type": recode_party_type(col("party_type")),
        }
    )
    return (
        parties.where("tax_id IS NOT NULL")
        .groupBy("tax_id")
        .agg(
            count("*").alias("party_count"),
            count_distinct("party_name").alias("name_count"),
            expr("count(DISTINCT nvl(party_type, '')) AS type_count"),
            F.max("party_id").alias("last_party_id"),
            max_by("party_type", "party_id").alias("last_type"),
        )
        .where("party_count > 1")
    )


def party_identity_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster party records that are transitively linked by a shared tax id or name.

    ``cluster_id`` is the smallest party id in the cluster. The placeholder tax id and 0 are not
    used for matching.
    """
    parties = open_ledger(spark, source).parties
    tax_number = lenient_tax_number("party_tax_id")
    valid_tax_number = when(
        ~tax_number.isin("0", settings.placeholder_tax_id), tax_number
    )
    match_keys = materialize(
        parties.select(
            "party_id",
            posexplode(array(valid_tax_number, comparable_name("party_name"))).alias(
                "kind", "mark"
            ),
        ).where("mark IS NOT NULL")
    )
    # Link each party to the smallest party id with the same match key to avoid generating all pairs.
    shared_keys = (
        match_keys.groupBy("kind", "mark")
        .agg(F.min("party_id").alias("first_id"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = match_keys.join(
        prepare_skew_join_lookup(shared_keys), ["kind", "mark"]
    ).select("party_id", "first_id")
    clusters = connected_components(edges).toDF(
        "party_id", "cluster_id", "cluster_size"
    )
    return parties.join(clusters, "party_id", "left").selectExpr(
        "party_id",
        "nvl(cluster_id, party_id) AS cluster_id",
        "nvl(cluster_size, 1) AS cluster_size",
    )


def untyped_party_worklist(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parties with tax withheld whose type is neither entity (J) nor individual (N).

    ``suggested_type`` is J for type P. Otherwise it is the type of the latest typed party whose
    tax id matches exactly.
    """
    ledger = open_ledger(spark, source)
    has_valid_type = col("party_type").isin("J", "N").eqNullSafe(True)
    lines = get_withholdings(ledger.movements, settings)
    party_totals = (
        deduplicate_lines(lines, "party_id", "company_id", "withheld")
        .groupBy("party_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("company_id").alias("company_count"),
            total("withheld").alias("withheld"),
        )
    )
    worklist = join_parties(
        party_totals, ledger.parties.where(~has_valid_type), "inner"
    )
    type_lookup = ledger.parties.where(
        has_valid_type & (col("party_tax_id") != settings.placeholder_tax_id)
    )
    type_lookup = type_lookup.withColumnRenamed("party_type", "twin_type")
    return enrich_with_latest(
        worklist, type_lookup, "party_tax_id", "twin_type", "party_id"
    ).selectExpr(
        "party_id",
        *PARTY_FIELDS,
        "line_count",
        "company_count",
        "withheld",
        "if(party_type = 'P', 'J', twin_type) AS suggested_type",
    )


def tax_id_check_digits(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parties with an invalid check digit, and the number of certificates due to each.

    The stated digit comes from the party's latest form that has one, falling back to the digit
    after the hyphen in the tax id. A non-numeric tax id has no expected digit, so any stated digit
    is a mismatch.
    """
    ledger = open_ledger(spark, source)
    latest_form_digits = (
        ledger.party_tax_forms.where("trim(check_digit) <> ''")
        .groupBy("party_id")
        .agg(expr("max_by(trim(check_digit), (received_at, form_id)) AS on_form"))
    )
    certificate_counts = (
        compute_certified_amounts(ledger, settings)
        .groupBy("party_id")
        .agg(count_distinct("company_id").alias("certificate_count"))
    )
    return (
        ledger.parties.join(latest_form_digits, "party_id", "left")
        .select(
            "party_id",
            "party_tax_id",
            "party_name",
            coalesce("on_form", extract_check_digit("party_tax_id")).alias(
                "stated_digit"
            ),
            compute_check_digit("party_tax_id").alias("expected_digit"),
        )
        .where("stated_digit <> nvl(string(expected_digit), '')")
        .join(certificate_counts, "party_id", "left")
        .fillna({"certificate_count": 0})
    )
