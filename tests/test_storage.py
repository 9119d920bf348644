from collections import Counter
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import explode, lit

from holdback.errors import InputError, SettingsError
from holdback.storage.scratch import (
    materialize,
    get_checkpoint_folder,
    temporary_tables,
)
from holdback.storage.tables import KeyedTable, Step, VersionedTable
from tests.compare import rows


def test_failed_write_is_not_committed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(InputError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="cut short"):
        failing_df = spark.range(99).selectExpr(
            "if(id < 98, id, raise_error('cut short')) AS id"
        )
        table.replace(failing_df, Step("feed"))
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert (
        reopened_table.read().count(),
        reopened_table.has_applied(Step("feed")),
    ) == (3, False)


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer, stale_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2))


def test_compaction_preserves_upserts_deletes_and_idempotency(spark, tmp_path):
    expected = {}
    for batch_id in range(7):
        keys = [None, batch_id % 3, 10 + batch_id]
        changes_df = (
            spark.range(1).select(explode(lit(keys)), lit(batch_id)).toDF("key", "v")
        )
        table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
        table.upsert(changes_df, Step("feed", batch_id), remove_if="key = 1 AND v > 1")
        table.upsert(changes_df.withColumn("v", lit(-1)), Step("feed", batch_id))
        expected |= dict.fromkeys(keys, batch_id)
    del expected[1]
    assert rows(table.read()) == Counter(expected.items())
    assert len(VersionedTable(spark, str(tmp_path)).parts) <= 2


def test_small_changes_are_compacted_without_rewriting_base_data(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=2)
    table.upsert(spark.range(50_000), Step("feed", 0))
    base_parts = table.log.parts
    for batch_id in (1, 2, 3):
        table.upsert(
            spark.range(batch_id, batch_id + 1),
            Step("feed", batch_id),
            remove_if="id < 3",
        )
    assert base_parts.items() < table.log.parts.items() and len(table.log.parts) == 2
    assert table.read().count() == 49_998


def test_cluster_mode_requires_checkpoint_dir():
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    for master in ("yarn", "local-cluster[2,1,1024]"):
        mock_spark.sparkContext.master = master
        with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///scratch"
    assert get_checkpoint_folder(mock_spark) == "hdfs:///scratch"
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    outer_df = materialize(spark.range(5))
    with temporary_tables(spark):
        path = Path(urlparse(materialize(spark.range(5)).inputFiles()[0]).path)
        assert (
            path.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
            and path.exists()
        )
    assert not path.exists() and outer_df.count() == 5
