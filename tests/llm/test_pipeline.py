from collections import Counter

import pytest

from corpus_pipeline import STAGES, run_pipeline
from holdback.llm.queries import read_table
from tests.compare import collect_records, rows
from tests.llm import test_decontamination, test_near_duplicates
from tests.llm.test_sharding import get_shard_sizes

DOC_SCHEMA = "doc_id bigint, text string, source string, score int, kept int, copies int, `a.b` int"


def test_output_is_quality_filtered_deduplicated_and_decontaminated(
    spark, sample, sample_rows
):
    result = run_pipeline(spark, sample)
    assert result.columns == [
        *read_table(spark, sample, "documents").columns,
        "size",
        "shard",
        "slot",
    ]
    doc_counts = rows(result, "doc_id", "text")
    docs = list(doc_counts)
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    assert len(docs) > 400 and max(doc_counts.values()) == 3
    assert all(labels.get(doc_id, 1) for doc_id, _ in docs)
    assert all(is_kept for *_, is_kept in test_near_duplicates.brute_force(docs))
    overlaps = test_decontamination.brute_force(
        docs, sample_rows("benchmark", "item_id", "text")
    )
    assert all(
        20 * len(hit_positions) < n_words for _, n_words, hit_positions, _ in overlaps
    )
    shard_sizes = get_shard_sizes(collect_records(result))
    assert len(shard_sizes) == 8 and shard_sizes[-1] < 1.001 * shard_sizes[0]


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_handles_edge_cases_and_empty_input(
    spark, sample, sample_rows, table, name, stage
):
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    good_text = next(
        text for n, text in sample_rows("documents", "doc_id", "text") if labels.get(n)
    )
    texts = [
        (1, good_text),
        (1, good_text),
        (2, None),
        (3, ""),
        (None, f"{good_text} " * 200),
    ]
    docs = [(doc_id, text, None, 1, 2, 3, 4) for doc_id, text in texts]
    dropped = {
        "quality": [docs[2], docs[3]],
        "near_duplicates": [docs[1], docs[4]],
    }.get(name, [])
    input_df = table(docs, DOC_SCHEMA)
    assert rows(stage(spark, input_df, sample), *input_df.columns) == Counter(
        docs
    ) - Counter(dropped)
    assert not collect_records(stage(spark, table([], DOC_SCHEMA), sample))
