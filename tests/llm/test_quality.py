from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import expr

from holdback.llm.quality import (
    drop_low_quality,
    score_quality,
    train_quality_model,
    knn_weighted_vote,
)
from holdback.llm.queries import build_quality_model, quality_scores, read_table
from tests.compare import collect_records, rows

LABEL_SCHEMA = "doc_id bigint, quality int"
GOOD = "The river rose slowly, and the town prepared for it."
BAD = "BUY!! NOW!! BUY!! NOW!! $$$"


def test_knn_vote_weights_by_similarity_and_includes_ties():
    similarities = np.array([[0.9, 0.3, 0.1], [0.8, 0.4, 0.4], [0.0, -0.5, 0.0]])
    assert knn_weighted_vote(
        similarities, np.array([1.0, 0.0, 1.0]), 2
    ) == pytest.approx([0.75, 0.75, 0.5])


def test_classifies_held_out_documents_correctly(spark, sample, sample_rows):
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    scored = collect_records(quality_scores(spark, sample))
    for row in scored:
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    for label in (0, 1):
        predictions = [
            r["predicted"]
            for r in scored
            if r["held_out"] and labels.get(r["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels = read_table(spark, sample, "labels").withColumn("quality", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    for expected, actual in zip(
        build_quality_model(spark, sample), build_quality_model(spark, str(tmp_path))
    ):
        assert np.array_equal(expected, actual)


def test_edge_cases(table):
    texts = [
        (1, GOOD),
        (2, BAD),
        (2, BAD),
        (3, None),
        (4, " "),
        (None, GOOD),
        (5, f"{BAD} " * 10**5),
    ]
    docs = table(
        [(*row, "mine") for row in texts], "doc_id bigint, text string, score string"
    )
    labels = table(
        [(1, 1), (1, 1), (2, 0), (3, 1), (4, None), (None, 0), (99, 1)], LABEL_SCHEMA
    )
    model = train_quality_model(docs, labels)
    assert model.labels.tolist() == [1, 0]
    scores = [
        row["score"]
        for row in collect_records(score_quality(docs, model, neighbours=1))
    ]
    assert scores == [1, 0, 0, 0, 0, 1, 0]
    assert rows(drop_low_quality(docs, model)) == {
        (1, GOOD, "mine"): 1,
        (None, GOOD, "mine"): 1,
    }


def test_training_respects_max_examples(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    assert train_quality_model(
        docs, labels, max_examples=30, dimensions=8
    ).vectors.shape == (30, 8)


def test_empty_tables(table):
    model = train_quality_model(table([]), table([], LABEL_SCHEMA))
    assert rows(score_quality(table([(1, GOOD)]), model), "score", "predicted") == {
        (0.5, 1): 1
    }
    assert not collect_records(score_quality(table([]), model))
