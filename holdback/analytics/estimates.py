"""Approximate ledger-wide aggregates from fixed-size sketches, built per task and then merged."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    struct,
    when,
)

from holdback.functions.money import to_money
from holdback.functions.periods import period_year
from holdback.operators.filters import filter_present
from holdback.operators.joins import join_filers
from holdback.operators.lines import (
    get_withholdings_with_rules,
    filter_tax_rows,
    get_withholdings,
)
from holdback.operators.sizing import broadcast_if_small
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import store_table
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import materialize, resolve_output_folder

# 2**15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_parties(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Estimate how many distinct parties each filer withheld from, per period and year to date.

    Writes one HyperLogLog sketch per filer and period to ``party_sketches``.
    """
    ledger = open_ledger(spark, source)
    lines = filter_present(
        get_withholdings(ledger.movements, settings), "party_id"
    ).where("period > 0")
    company_sketches = lines.groupBy("company_id", "period").agg(
        hll_sketch_agg("party_id", SKETCH_BITS).alias("sketch")
    )
    filer_sketches = (
        join_filers(company_sketches, ledger.companies)
        .groupBy("filer_tax_id", "period")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    root = resolve_output_folder(spark, output, "sketches")
    return estimate_party_counts(store_table(filer_sketches, root, "party_sketches"))


def estimate_party_counts(sketches: DataFrame) -> DataFrame:
    """Estimate party counts from stored sketches. Their union counts a recurring party once."""
    ytd_window = Window.partitionBy("filer_tax_id", period_year(col("period"))).orderBy(
        "period"
    )
    ytd_sketch = hll_union_agg("sketch").over(ytd_window)
    return sketches.select(
        "filer_tax_id",
        "period",
        hll_sketch_estimate("sketch").alias("parties_in_period"),
        hll_sketch_estimate(ytd_sketch).alias("parties_year_to_date"),
    )


def approx_withholding_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of withheld amounts per concept.

    Each result is an amount present in the data. The sketch stores doubles, which are precise to
    15 digits; a second scan recovers the exact amounts only if an estimate exceeds that precision.
    """
    lines = get_withholdings_with_rules(open_ledger(spark, source), settings).select(
        "concept", "withheld"
    )
    percentiles = percentile_approx(
        expr("double(withheld)"), [*QUANTILES.values()], QUANTILE_ACCURACY
    )
    estimates = materialize(
        lines.groupBy("concept").agg(
            count("*").alias("line_count"), percentiles.alias("estimates")
        )
    )
    if not estimates.where("array_max(estimates) >= 1e13").isEmpty():
        return _resolve_quantile_amounts(estimates, lines)
    amounts = (
        to_money(col("estimates")[index]).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return estimates.select("concept", "line_count", *amounts)


def _resolve_quantile_amounts(estimates: DataFrame, lines: DataFrame) -> DataFrame:
    """Resolve each estimate to the exact amount nearest the quantile's rank.

    The candidates are the amounts that round to the same double, at most a few hundred.
    """
    rank_window = Window.partitionBy("concept").orderBy("estimates_below", "amount")
    ranked = (
        lines.join(broadcast_if_small(estimates), "concept")
        .groupBy(
            *estimates.columns,
            expr(
                "size(filter(estimates, e -> e < double(withheld))) AS estimates_below"
            ),
            expr(
                "if(array_contains(estimates, double(withheld)), withheld, NULL) AS amount"
            ),
        )
        .count()
        .withColumn("last_rank", F.sum("count").over(rank_window))
    )

    def find_nearest_amount(index: int, share: float) -> Column:
        amount = expr(f"if(double(amount) = estimates[{index}], amount, NULL)")
        reaches_target_rank = col("last_rank") >= share * col("line_count")
        return coalesce(F.min(when(reaches_target_rank, amount)), F.max(amount))

    return ranked.groupBy("concept", "line_count").agg(
        *(
            find_nearest_amount(index, share).alias(name)
            for index, (name, share) in enumerate(QUANTILES.items())
        )
    )


def approx_frequent_parties(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    share: float = 0.005,
) -> DataFrame:
    """Return the parties with more than ``share`` of all withholding lines, and their line counts.

    The first pass finds heavy-hitter candidates with a fixed number of counters, and the second
    counts only those candidates. Neither pass shuffles a row per party, and the counts are exact.
    """
    lines = filter_present(
        filter_tax_rows(open_ledger(spark, source).movements, settings), "party_id"
    )
    # There are at most 2 / share candidates.
    candidates = lines.freqItems(["party_id"], share / 2).first()[0]
    party_id = col("party_id")
    counts = lines.groupBy(
        when(party_id.isin(candidates), party_id).alias("party_id")
    ).agg(count("*").alias("line_count"))
    return (
        counts.agg(
            F.sum("line_count").alias("lines"), collect_list(struct("*")).alias("all")
        )
        .select("lines", inline("all"))
        .where(party_id.isNotNull() & (col("line_count") > share * col("lines")))
        .drop("lines")
    )
