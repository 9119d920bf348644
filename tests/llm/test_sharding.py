from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq

from holdback.llm.queries import shard_manifest
from holdback.llm.sharding import assign_shards, partition_by_differencing, write_shards
from holdback.session import session_options
from tests.compare import collect_records, rows


def get_shard_sizes(records: list[dict]) -> list[int]:
    """Return the sorted shard sizes, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in records:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


def test_differencing_matches_hand_computed_partitions():
    # Greedy assignment would give 17 and 13.
    assert sorted(
        np.bincount(partition_by_differencing([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4])
    ) == [14, 16]
    assert sorted(
        np.bincount(partition_by_differencing([8, 7, 6, 5, 4], 3), [8, 7, 6, 5, 4])
    ) == [8, 11, 11]
    assert partition_by_differencing([3, 4], 1).tolist() == [0, 0]
    assert partition_by_differencing([], 4).tolist() == []


def test_sample_shards_are_balanced_within_a_few_bytes(spark, sample, sample_rows):
    manifest = collect_records(shard_manifest(spark, sample))
    texts = {
        doc_id: text.encode()
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in manifest} == {
        doc_id: (len(text) + 1, crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(texts[r["doc_id"]], r["shard"]) for r in manifest}) == len(
        set(texts.values())
    )
    shard_sizes = get_shard_sizes(manifest)
    assert len(shard_sizes) == 8 and shard_sizes[-1] - shard_sizes[0] <= 16


def test_multilevel_assignment_balances_skew_regardless_of_partitioning(spark, table):
    rng = Random(2)
    docs = [(n, f"{n:x>{rng.randint(5, 400)}}") for n in range(3000)]
    docs += [(n, "heavy " * 9) for n in range(3000, 4500)]
    assigned_df = assign_shards(table(docs), groups_per_task=256)
    shard_sizes = get_shard_sizes(collect_records(assigned_df))
    assert shard_sizes[-1] - shard_sizes[0] < 0.002 * shard_sizes[0]
    with session_options(spark, {"spark.sql.shuffle.partitions": 3}):
        assert rows(assign_shards(table(docs[::-1]), groups_per_task=256)) == rows(
            assigned_df
        )


def test_assigns_a_slot_to_every_edge_case_row(table):
    texts = [
        (1, None),
        (2, None),
        (3, ""),
        (None, "é"),
        (None, "é"),
        (4, "x" * 10**6),
        (4, "y"),
    ]
    docs_df = table(
        [(*row, "old", "mine") for row in texts],
        "doc_id int, text string, shard string, item string",
    )
    assigned_df = assign_shards(docs_df, 3)
    assert assigned_df.columns == ["doc_id", "text", "shard", "item", "size", "slot"]
    assert get_shard_sizes(collect_records(assigned_df)) == [5, 6, 10**6 + 1]
    assert rows(assigned_df, "item") == {("mine",): 7}


def test_empty_input_returns_no_rows(table):
    assert assign_shards(table([])).count() == 0


def test_shard_files_are_sorted_by_slot(table, tmp_path):
    write_shards(
        assign_shards(table([(n, str(n)) for n in range(100)]), 2),
        str(tmp_path / "out"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))
