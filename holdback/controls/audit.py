"""Audit sampling and anomaly detection for withholding lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from holdback.operators.filters import filter_present
from holdback.operators.lines import deduplicate_lines, get_withholdings
from holdback.operators.ordered import group_sum, with_window_measures, running_sum
from holdback.operators.sizing import prepare_skew_join_lookup
from holdback.schemas import MONEY_TYPE, WIDE_TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import materialize


def withholding_outliers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    deviations: int = 20,
    min_lines: int = 10,
) -> DataFrame:
    """Return lines more than ``deviations`` median absolute deviations (MAD) above the median.

    Lines are grouped by company and account. Exact medians are used because the data entry errors
    this check targets would distort a mean.
    """
    group_keys = ["company_id", "chart_id", "account"]
    lines = filter_present(
        get_withholdings(open_ledger(spark, source).movements, settings), *group_keys
    )
    lines = deduplicate_lines(lines, *group_keys, "withheld")
    amount_counts = materialize(
        lines.groupBy(*group_keys, "withheld").agg(count("*").alias("times"))
    )
    medians = _compute_lower_median(amount_counts, group_keys, "withheld", "median")
    deviation_counts = (
        amount_counts.join(
            prepare_skew_join_lookup(medians.where(col("group_size") >= min_lines)),
            group_keys,
        )
        .groupBy(
            *group_keys,
            "median",
            expr("abs(withheld - median)").cast(MONEY_TYPE).alias("distance"),
        )
        .agg(F.sum("times").alias("times"))
    )
    mad_stats = _compute_lower_median(
        deviation_counts, [*group_keys, "median"], "distance", "mad"
    ).where("mad > 0")
    is_outlier = col("withheld") > col("median") + deviations * col("mad")
    outliers = lines.join(prepare_skew_join_lookup(mad_stats), group_keys).where(
        is_outlier
    )
    return outliers.select(
        "movement_id", *group_keys, "withheld", "median", "mad", "group_size"
    )


def _compute_lower_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's lower median and ``group_size`` from the frequencies in ``times``.

    The lower median of n values is the ceil(n/2)-th smallest.
    """
    return (
        with_window_measures(
            value_counts,
            keys,
            [value_col],
            upto=running_sum("times"),
            group_size=group_sum("times"),
        )
        .where("2 * (upto - times) < group_size AND group_size <= 2 * upto")
        .select(*keys, col(value_col).alias(output_col), "group_size")
    )


def first_digit_deviations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_lines: int = 110,
) -> DataFrame:
    """Run a chi-square test of each company's withholding amounts against Benford's law.

    Fabricated or split amounts tend to violate the law. A ``chi_square`` above 20.1 is significant
    at the 1% level, and ``excess_digit`` is the most overrepresented first digit. Companies with
    fewer than ``min_lines`` lines are skipped: the expected count of nines is too low for the test
    to be valid.
    """
    lines = get_withholdings(open_ledger(spark, source).movements, settings)
    lines = filter_present(lines, "company_id").withColumn(
        "digit", expr("int(left(string(bigint(withheld * 100)), 1))")
    )
    digit_counts = array(*(count_if(col("digit") == digit) for digit in range(1, 10)))
    return (
        deduplicate_lines(lines, "company_id", "digit")
        .groupBy("company_id")
        .agg(count("*").alias("line_count"), digit_counts.alias("seen"))
        .where(col("line_count") >= min_lines)
        .withColumn(
            "due", expr("transform(sequence(1, 9), d -> line_count * log10(1 + 1 / d))")
        )
        .withColumn("gaps", expr("zip_with(seen, due, (s, d) -> (s - d) / sqrt(d))"))
        .selectExpr(
            "company_id",
            "line_count",
            "round(aggregate(gaps, 0D, (sum, gap) -> sum + gap * gap), 3) AS chi_square",
            "int(array_position(gaps, array_max(gaps))) AS excess_digit",
        )
    )


def monetary_unit_sample(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, picks: int = 500
) -> DataFrame:
    """Draw a systematic sample of lines with probability proportional to amount.

    The cumulative amount, ordered by ``movement_id``, is divided into ``picks`` equal intervals.
    The line at each interval's midpoint is selected, so a large line can be selected several times.
    """
    lines = get_withholdings(open_ledger(spark, source).movements, settings)
    cumulative_lines = with_window_measures(
        deduplicate_lines(lines, "company_id", "party_id", "withheld"),
        [],
        ["movement_id"],
        cumulative=running_sum("withheld"),
        overall=group_sum("withheld"),
    )

    def build_pick_count_sql(cumulative_expr: str) -> str:
        return f"({2 * picks} * ({cumulative_expr}) + overall) DIV (2 * overall)"

    return (
        cumulative_lines.selectExpr(
            "*",
            f"int({build_pick_count_sql('cumulative - withheld')}) + 1 AS first_pick",
            f"int({build_pick_count_sql('cumulative')}) AS last_pick",
        )
        .where("first_pick <= last_pick")
        .select(
            explode(sequence("first_pick", "last_pick")).alias("pick_no"),
            "movement_id",
            "company_id",
            "party_id",
            "withheld",
            col("cumulative").cast(WIDE_TOTAL_TYPE),
        )
    )


def audit_sample_per_company(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    picks: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw a random sample of each company's withholding lines, deterministic for a given seed.

    Lines are ranked by a hash of their id. Each task shuffles only its top ``picks`` lines per
    company, so a large company's lines never all end up in one partition.
    """
    lines = get_withholdings(open_ledger(spark, source).movements, settings)
    lines = deduplicate_lines(
        filter_present(lines, "company_id"), "company_id", "withheld"
    )
    sample_window = Window.partitionBy("company_id").orderBy(
        xxhash64(lit(seed), "movement_id"), "movement_id"
    )
    ranked_lines = lines.withColumn("pick_no", row_number().over(sample_window))
    population_sizes = lines.groupBy("company_id").agg(count("*").alias("population"))
    return (
        ranked_lines.where(col("pick_no") <= picks)
        .join(population_sizes, "company_id")
        .select("company_id", "pick_no", "population", "movement_id", "withheld")
    )
