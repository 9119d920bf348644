"""Anomaly scores for prioritizing withholding lines in an audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    floor,
    greatest,
    log2,
    pmod,
    struct,
    unix_seconds,
    when,
)

from holdback.functions.periods import fold_year_end, last_day_of_period, utc_date
from holdback.operators.joins import attach_account_rules
from holdback.operators.lines import deduplicate_lines, get_withholdings
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import materialize

# Feature name -> (peer group expression, feature value expression).
FEATURES = {
    "party": ("company_id", "party_id"),
    "account": ("company_id", "xxhash64(concept)"),
    "amount": ("rule_no", "floor(log2(withheld))"),
    "time": ("0", "hour_of_day + if(weekday(day) >= 5, 24, 0)"),
    "delay": ("0", "if(days_late <= 0, -1, floor(log2(days_late)))"),
}


def posting_anomaly_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each withholding line on the rarity of five features and report the ``main_reason``.

    The features are party and account concept (per company), amount magnitude (per rule), posting
    hour with a weekend flag (UTC), and posting delay. A feature scores n bits if one in 2**n lines
    in the peer group has an equally rare or rarer value, so the most common value scores 0.
    ``score`` is the sum of all five, so several mild anomalies can outrank a single strong one.
    """
    ledger = open_ledger(spark, source)
    output_cols = (
        "company_id",
        "party_id",
        "account",
        "period",
        "posted_at",
        "withheld",
    )
    lines_with_rules = attach_account_rules(
        get_withholdings(ledger.movements, settings),
        ledger.accounts,
        ledger.tax_rules,
        "left",
    )
    posting_date = utc_date("posted_at")
    time_cols = {
        "day": posting_date,
        "hour_of_day": floor(pmod(unix_seconds("posted_at"), 86400) / 3600),
        "days_late": datediff(
            posting_date, last_day_of_period(fold_year_end(col("period")))
        ),
    }
    # Struct keys make the join null-safe, so lines with a null company or party still get a score.
    join_keys = {
        f"{feature}_key": expr(
            f"struct({index} AS trait, bigint({peer_group}) AS peers, bigint({value}) AS value)"
        )
        for index, (feature, (peer_group, value)) in enumerate(FEATURES.items())
    }
    deduplicated = deduplicate_lines(
        lines_with_rules, *output_cols, "rule_no", "concept"
    ).withColumns(time_cols)
    lines = materialize(
        deduplicated.withColumns(join_keys).select(
            "movement_id", *output_cols, *join_keys
        )
    )
    rarity_scores = materialize(
        _compute_rarity_scores(
            lines.unpivot([], list(join_keys), "name", "key").select("key.*")
        )
    )

    scored = lines
    for index, feature in enumerate(FEATURES):
        feature_scores = rarity_scores.where(f"trait = {index}").selectExpr(
            f"struct(trait, peers, value) AS {feature}_key", f"bits AS {feature}_score"
        )
        scored = scored.join(feature_scores, f"{feature}_key")
    score_cols = [f"{feature}_score" for feature in FEATURES]
    max_score = greatest(*score_cols)
    reason = coalesce(
        *(when(col(f"{feature}_score") == max_score, feature) for feature in FEATURES)
    )
    return scored.select(
        "movement_id",
        *output_cols,
        *score_cols,
        expr(" + ".join(score_cols)).alias("score"),
        when(max_score > 0, reason).alias("main_reason"),
    )


def _compute_rarity_scores(feature_values: DataFrame) -> DataFrame:
    """Compute the rarity in ``bits`` of each ``value`` per feature (``trait``) and peer group."""
    counts = feature_values.groupBy("trait", "peers", "value").agg(
        count("*").alias("times")
    )
    frequency_cols = ["trait", "peers", "times"]
    # n lines have fewer than sqrt(2n) distinct counts, so window partitions are always small.
    cumulative_window = Window.partitionBy("trait", "peers").orderBy("times")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bits = log2(
        F.sum("lines").over(full_window) / F.sum("lines").over(cumulative_window)
    )
    frequency_scores = (
        counts.groupBy(*frequency_cols)
        .agg(F.sum("times").alias("lines"))
        .select(struct(*frequency_cols).alias("level"), bits.alias("bits"))
    )
    scored = counts.withColumn("level", struct(*frequency_cols)).join(
        frequency_scores, "level"
    )
    return scored.select("trait", "peers", "value", "bits")
