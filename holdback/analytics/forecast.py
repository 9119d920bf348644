"""Next-month withholding forecast per company, for cash planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_max, col, explode, lit

from holdback.analytics.trends import aggregate_monthly_withholding
from holdback.functions.periods import calendar_months
from holdback.operators.filters import exclude_companies
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import materialize

# Candidate weights (alpha) for the latest month; 1.0 is a naive forecast that repeats it.
SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
BACKTEST_MONTHS = 3


def withholding_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the month after ``settings.period`` by exponential smoothing of the monthly history.

    A single company has too little history for tuning, so all companies share the smoothing weight
    that backtests best on their latest months. ``actual`` is for evaluation only and does not
    affect the forecast. The payables company is excluded because it posts in batches.
    """
    history_months = calendar_months(
        min(settings.period_range[0], settings.period), settings.period
    )
    forecast_month = calendar_months(history_months[-1], history_months[-1] + 100)[1]
    movements = open_ledger(spark, source).movements
    if settings.payables_company:
        movements = exclude_companies(movements, [settings.payables_company.company_id])
    series = materialize(
        aggregate_monthly_withholding(
            movements, [*history_months, forecast_month], settings
        )
        .withColumn("months", lit(history_months))
        .selectExpr(
            "company_id",
            f"nvl(by_month[{history_months[-1]}], 0) AS last_month",
            f"nvl(by_month[{forecast_month}], 0) AS actual",
            "transform(months, month -> double(nvl(by_month[month], 0))) AS history",
        )
        .where("array_max(history) > 0")
    )
    weight = lit(
        _select_smoothing_weight(series, len(history_months), SMOOTHING_WEIGHTS)
    )
    return series.withColumn(
        "forecast", _exponential_smoothing(col("history"), weight)
    ).drop("history")


def _exponential_smoothing(history: Column, weight: Column) -> Column:
    return aggregate(
        history, history[0], lambda level, value: level + weight * (value - level)
    )


def _select_smoothing_weight(
    series: DataFrame, num_months: int, weights: Sequence[float]
) -> float:
    """Return the weight with the lowest total backtest error, scaled by each company's peak."""
    history, cutoff = col("history"), col("cut")
    forecast = _exponential_smoothing(F.slice(history, 1, cutoff), col("weight"))
    error = F.abs(forecast - history[cutoff]) / array_max(history)
    cutoffs = lit(list(range(1, num_months))[-BACKTEST_MONTHS:]).cast("array<int>")
    best = (
        series.withColumn("weight", explode(lit(list(weights))))
        .withColumn("cut", explode(cutoffs))
        .groupBy("weight")
        # Decimal sums are order-independent, so the selected weight is deterministic.
        .agg(F.sum(error.cast("decimal(8,6)")).alias("error"))
        .orderBy("error", "weight")
        .first()
    )
    return best["weight"] if best else weights[-1]
