"""Party rankings and withholding trends over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    row_number,
    struct,
    when,
)

from holdback.functions.money import total
from holdback.functions.periods import calendar_months, fold_year_end, period_year
from holdback.maintenance.register import updates_to_states
from holdback.operators.filters import filter_present
from holdback.operators.joins import join_parties
from holdback.operators.lines import (
    deduplicate_lines,
    get_withholdings_with_rules,
    get_withholdings,
)
from holdback.operators.ordered import with_window_measures, last_preceding_value
from holdback.schemas import TOTAL_TYPE
from holdback.settings import DEFAULTS, Settings
from holdback.sources.ledger import Source, open_ledger


def top_parties_by_concept(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, top: int = 10
) -> DataFrame:
    """Return the top parties by tax withheld per period and concept, with their share of the total.

    Each task emits only its local top N, so a large concept is never fully sorted in one partition.
    """
    ledger = open_ledger(spark, source)
    group_cols = ["period", "concept"]
    lines = filter_present(
        get_withholdings_with_rules(ledger, settings), "period", "party_id"
    )
    party_totals = (
        deduplicate_lines(lines, *group_cols, "party_id", "withheld")
        .groupBy(*group_cols, "party_id")
        .agg(total("withheld").alias("withheld"))
    )
    group_totals = party_totals.groupBy(*group_cols).agg(
        F.sum("withheld").cast("double").alias("overall")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("withheld"), "party_id")
    top_parties = (
        party_totals.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top)
        .join(group_totals, group_cols)
    )
    return join_parties(top_parties, ledger.parties).selectExpr(
        *group_cols,
        "position",
        "party_id",
        "party_name",
        "withheld",
        "withheld / overall AS share"
    )


def aggregate_monthly_withholding(
    movements: DataFrame, months: list[int], settings: Settings
) -> DataFrame:
    """Return one row per company, with ``by_month`` mapping each month to the tax withheld."""
    lines = (
        filter_present(get_withholdings(movements, settings), "company_id")
        .withColumn("period", fold_year_end(col("period")))
        .where(col("period").isin(months))
    )
    return (
        deduplicate_lines(lines, "company_id", "period", "withheld")
        .groupBy("company_id", "period")
        .agg(total("withheld").alias("withheld"))
        .groupBy("company_id")
        .agg(
            map_from_entries(collect_list(struct("period", "withheld"))).alias(
                "by_month"
            )
        )
    )


def withholding_trend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's tax per month in the range, with month-over-month change and YTD."""
    months = calendar_months(*settings.period_range)
    company_window = Window.partitionBy("company_id").orderBy("period")
    ytd_window = Window.partitionBy("company_id", period_year(col("period"))).orderBy(
        "period"
    )
    return (
        aggregate_monthly_withholding(
            open_ledger(spark, source).movements, months, settings
        )
        .withColumn("period", explode(lit(months)))
        .selectExpr("company_id", "period", "nvl(by_month[period], 0) AS withheld")
        .withColumn("previous", lag("withheld").over(company_window))
        .withColumn(
            "change_ratio", expr("try_divide(double(withheld - previous), previous)")
        )
        .withColumn("year_to_date", F.sum("withheld").over(ytd_window).cast(TOTAL_TYPE))
    )


def withholding_by_type_as_of(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate tax by the party's type in the register and its type as of the posting time.

    Where the two differ, reports classify the tax differently than they would have at the time.
    """
    ledger = open_ledger(spark, source)
    lines = filter_present(get_withholdings(ledger.movements, settings), "period")
    lines = deduplicate_lines(
        lines, "party_id", "posted_at", "period", "withheld"
    ).selectExpr(
        "party_id",
        "posted_at AS at",
        "true AS is_line",
        "movement_id AS id",
        "period",
        "withheld",
    )
    changes = (
        updates_to_states(ledger.party_updates)
        .withColumn("type", _normalize_party_type("party_type"))
        .selectExpr(
            "party_id",
            "changed_at AS at",
            "false AS is_line",
            "update_id AS id",
            "type",
        )
        .distinct()
    )
    # As-of join via union and window, which avoids joining each line to its party's full history.
    # On equal timestamps the change sorts first, so it applies to the line.
    timeline = lines.unionByName(changes, allowMissingColumns=True)
    party_totals = (
        with_window_measures(
            timeline,
            ["party_id"],
            ["at", "is_line", "id"],
            changed_to=last_preceding_value("type"),
        )
        .where("is_line")
        .groupBy("party_id", "period", "changed_to")
        .agg(count("*").alias("lines"), F.sum("withheld").alias("withheld"))
    )
    return (
        join_parties(party_totals, ledger.parties)
        .withColumn("register_type", _normalize_party_type("party_type"))
        .withColumn("posted_type", coalesce("changed_to", "register_type"))
        .groupBy("period", "register_type", "posted_type")
        .agg(F.sum("lines").alias("line_count"), total("withheld").alias("withheld"))
    )


def _normalize_party_type(column: str) -> Column:
    return when(col(column).isin("J", "N", "F", "P"), col(column)).otherwise("NONE")
