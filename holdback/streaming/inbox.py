"""Incremental aggregation of incoming payables workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from holdback.functions.money import total
from holdback.operators.aggregates import PAYABLES_GROUP_KEYS, sum_payables
from holdback.operators.lines import filter_tax_rows
from holdback.operators.sizing import broadcast_if_small, reads_little
from holdback.plans.payables import normalize_payables
from holdback.plans.payables_inbox import (
    deduplicate_files,
    scan_payables,
    get_valid_lines,
)
from holdback.sources.inbox import (
    describe_files,
    has_content_column,
    read_folder,
    select_files,
)
from holdback.storage.scratch import materialize, temporary_tables
from holdback.storage.tables import KeyedTable, Step
from holdback.streaming.base import BatchLog, StreamJob


class PayablesInbox(StreamJob):
    """Adds each new payables workbook to the totals per vendor and withholding account.

    Workbooks are deduplicated by content hash before parsing. :meth:`files` reports the status of
    every file. In a watched folder, each path is ingested once; a file that failed to parse,
    perhaps because it was still being copied, is retried when it is modified.
    """

    name = "payables_inbox"
    input_table = "inbox_files"

    def read(self) -> DataFrame:
        return self._totals().read()

    def files(self) -> DataFrame:
        """Return each file's ``status`` ('read', 'copy' or a failure reason) and ``bad_lines``."""
        return self._file_log().read()

    def _totals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/table", PAYABLES_GROUP_KEYS)

    def _file_log(self) -> BatchLog:
        schema = "file_path string, modified_at timestamp, digest string, status string, bad_lines long"
        return BatchLog(self.spark, f"{self.root}/files", schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if "folder" in stream_df.columns:
            return stream_df.writeStream.foreachBatch(self._look_into_folder)
        files_df = select_files(stream_df, self.settings.payables_file_marker)
        return files_df.writeStream.foreachBatch(self._apply)

    def _look_into_folder(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            listing_df = read_folder(self.spark, batch_df.first().folder)
            files_df = select_files(
                listing_df, self.settings.payables_file_marker
            ).alias("now")
            is_processed = expr(
                "now.file_path = earlier.file_path"
                " AND (status = 'read' OR now.modified_at = earlier.modified_at)"
            )
            history_df = self._file_log().read(before=batch_id).alias("earlier")
            new_files_df = materialize(
                files_df.join(history_df, is_processed, "left_anti")
            )
            # Overwrite any output from a failed attempt at this batch, even with no new files.
            if not new_files_df.isEmpty() or self._file_log().has(batch_id):
                self._apply(new_files_df, batch_id)

    def _scan(self, files_df: DataFrame, paths_df: DataFrame) -> DataFrame:
        """Return the parsed lines of the files in ``paths_df`` without shuffling file contents."""
        if has_content_column(files_df) and not reads_little(paths_df):
            return scan_payables(files_df, self.settings).join(
                paths_df, "file_path", "left_semi"
            )
        selected_df = files_df.join(
            broadcast_if_small(paths_df), "file_path", "left_semi"
        )
        return scan_payables(selected_df, self.settings)

    def _apply(self, files_df: DataFrame, batch_id: int) -> None:
        totals = self._totals()
        file_log = self._file_log()
        step = Step(self.name, batch_id)
        if totals.has_applied(step):
            return
        with temporary_tables(self.spark):
            metadata_df = materialize(describe_files(files_df))
            processed_df = file_log.read(before=batch_id).where("status <> 'copy'")
            new_files_df = deduplicate_files(metadata_df).join(
                processed_df, "digest", "left_anti"
            )
            paths_df = materialize(new_files_df.selectExpr("original AS file_path"))
            parsed_df = materialize(self._scan(files_df, paths_df))
            status_df = parsed_df.groupBy(
                "file_path", expr("nvl(problem, 'read') AS status")
            ).agg(expr("count_if(bad_cells > 0) AS bad_lines"))
            audit_df = metadata_df.join(status_df, "file_path", "left").fillna(
                {"status": "copy"}
            )
            file_log.write(audit_df, batch_id)

            updates_df = sum_payables(
                filter_tax_rows(
                    normalize_payables(get_valid_lines(parsed_df)), self.settings
                )
            )
            if totals.exists():
                updates_df = (
                    updates_df.unionByName(
                        totals.read(matching=updates_df.select(*PAYABLES_GROUP_KEYS))
                    )
                    .groupBy(*PAYABLES_GROUP_KEYS)
                    .agg(
                        F.sum("line_count").alias("line_count"),
                        total("amount").alias("amount"),
                    )
                )
            totals.upsert(updates_df, step)
