"""Read and write reports as datasets partitioned by period.

The layout is ``<root>/<report>/close_period=<yyyymm>``, so reading a report's folder returns all of
its periods. Writing a period overwrites only that partition.
"""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdback.storage.files import SharedPath
from holdback.storage.publish import new_staging_path, publish, replacing

PERIOD_COLUMN = "close_period"
_COMPLETION_MARKER = "_COMPLETE"

# Quotes are doubled as in RFC 4180. Null is an empty field and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Spark reads this value as null, and it defaults to the empty string. A random sentinel that
    # appears in no file ensures that only unquoted empty fields are read as null.
    "nullValue": uuid4().hex,
    # The default is NUL, which drops any NUL preceding a quote. U+FFFF is a Unicode noncharacter.
    "charToEscapeQuoteEscaping": "\uffff",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
_READ_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS | _CSV_READ_OPTIONS}


def report_folder(root: str, report_name: str, period: int) -> str:
    return f"{root}/{report_name}/{PERIOD_COLUMN}={period}"


def is_complete(spark: SparkSession, root: str, report_name: str, period: int) -> bool:
    """Return whether a report and all reports written with it were fully published."""
    return SharedPath(
        spark, f"{report_folder(root, report_name, period)}/{_COMPLETION_MARKER}"
    ).exists()


def write_reports(
    reports: Mapping[str, DataFrame], root: str, period: int, fmt: str = "parquet"
) -> None:
    """Write named reports for one period, as 'parquet' or 'csv', and mark them complete.

    All reports are staged before any previous version is replaced.
    """
    staging_paths = {name: new_staging_path(f"{root}/{name}") for name in reports}
    for name, report in reports.items():
        report.write.options(**_WRITE_OPTIONS[fmt]).save(staging_paths[name], fmt)
    _publish_period(reports, staging_paths, root, period)


def write_report_periods(
    reports: Mapping[str, DataFrame], root: str, periods: Sequence[int]
) -> None:
    """Write several periods of each report in a single pass over its input and mark them complete.

    Rows are partitioned by the ``close_period`` column.
    """
    staging_paths = {name: new_staging_path(f"{root}/{name}") for name in reports}
    for name, report in reports.items():
        filtered_df = report.where(report[PERIOD_COLUMN].isin(list(periods)))
        filtered_df.hint("rebalance", PERIOD_COLUMN).write.parquet(
            staging_paths[name], partitionBy=PERIOD_COLUMN
        )
    for period in periods:
        partition_paths = {
            name: f"{path}/{PERIOD_COLUMN}={period}"
            for name, path in staging_paths.items()
        }
        for name, report in reports.items():
            # Spark creates no partition for a period without rows, so write a schema-only one.
            if not SharedPath(report.sparkSession, partition_paths[name]).exists():
                report.drop(PERIOD_COLUMN).limit(0).write.parquet(partition_paths[name])
        _publish_period(reports, partition_paths, root, period)


def _publish_period(
    reports: Mapping[str, DataFrame],
    staging_paths: Mapping[str, str],
    root: str,
    period: int,
) -> None:
    for name, report in reports.items():
        publish(
            report.sparkSession, staging_paths[name], report_folder(root, name, period)
        )
    # Each marker is inside its partition folder, so a partially replaced period is not complete.
    for name, report in reports.items():
        SharedPath(
            report.sparkSession,
            f"{report_folder(root, name, period)}/{_COMPLETION_MARKER}",
        ).create()


def read_report(
    spark: SparkSession,
    root: str,
    report_name: str,
    period: int,
    schema: StructType,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one period of a stored report with an explicit schema."""
    reader = spark.read.schema(schema).options(**_READ_OPTIONS[fmt])
    return reader.load(report_folder(root, report_name, period), fmt)


def write_by_period(report: DataFrame, folder: str, fmt: str) -> DataFrame:
    """Write a report to a new folder, partitioned by ``close_period``, and read it back."""
    writer = report.hint("rebalance", PERIOD_COLUMN).write.options(
        **_WRITE_OPTIONS[fmt]
    )
    writer.save(folder, fmt, partitionBy=PERIOD_COLUMN)
    reader = report.sparkSession.read.schema(report.schema).options(
        **_READ_OPTIONS[fmt]
    )
    return reader.load(folder, fmt).select(*report.columns)


def store_table(
    df: DataFrame, root: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table to ``<root>/<name>``, replacing any previous version, and read it back."""
    path = f"{root}/{name}"
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
