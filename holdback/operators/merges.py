"""Company merges, which report several companies under a single id and name."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, transform, when

from holdback.settings import Merge


def merge_companies(df: DataFrame, merges: Iterable[Merge]) -> DataFrame:
    """Apply each merge in order to ``company_id`` and ``company_name``, without reaggregating.

    A merge applies to companies whose current name contains a match for its pattern, and to the
    company that already has its target id. Later merges see the names assigned by earlier ones.
    """
    # Wrap the company in an array so that each merge references the previous result only once.
    # Plain projections reference it several times, which would double the plan with every merge.
    company = array(struct("company_id", "company_name"))
    for merge in merges:
        company = _apply(merge, company)
    merged_columns = {
        name: col("_merged")[name] for name in ("company_id", "company_name")
    }
    return (
        df.withColumn("_merged", company[0]).withColumns(merged_columns).drop("_merged")
    )


def _apply(merge: Merge, companies: Column) -> Column:
    target = struct(
        lit(merge.target_id).cast("long").alias("company_id"),
        lit(merge.target_name).alias("company_name"),
    )

    def remap_company(company: Column) -> Column:
        matches_pattern = company["company_name"].rlike(merge.pattern)
        is_target = company["company_id"] == merge.target_id
        return when(matches_pattern | is_target, target).otherwise(company)

    return transform(companies, remap_company)
