"""Score document quality with a k-nearest-neighbours classifier.

The terms of a text are its words, character-class trigrams and word repeat distances. Latent
semantic analysis (LSA), fitted on the labelled examples, projects these to a low-dimensional
vector. The example vectors are broadcast, so every document is compared with all of them in a
single scan.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from holdback.llm.batches import make_text_udf, hash_words

_WORD_TERMS = 1024
_PATTERN_TERMS = 512
_DISTANCE_TERMS = 8
_NUM_TERMS = _WORD_TERMS + _PATTERN_TERMS + _DISTANCE_TERMS
_DOCUMENTS_PER_BLOCK = 64
# Similarities within this tolerance count as ties, since they may differ only by rounding error.
_TIE_TOLERANCE = 1e-9

# Character classes 1 to 7. Class 0 covers all other bytes, including lowercase and non-ASCII.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


class QualityModel(NamedTuple):
    """The LSA components, plus the unit vector and label of each training example."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_000, dimensions: int = 48
) -> QualityModel:
    """Train on the ``docs`` (``doc_id``, ``text``) whose ``quality`` in ``labels`` is 0 or 1.

    Up to ``max_examples`` are sampled by a hash of the id. This bounds both the model size and the
    data collected to the driver (1.5 kB per example). Null ids, null labels and texts with no words
    are skipped. For duplicate ids, the labels are averaged and the lexicographically smallest text
    is used.
    """
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    terms_udf = make_text_udf(
        lambda texts: pa.array(map(bytes, _build_term_matrix(texts)), pa.binary()),
        "binary",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", terms_udf("text").alias("terms"))
    )
    valid_rows = [row for row in sorted(examples.collect()) if any(row.terms)]
    term_matrix = np.frombuffer(
        b"".join(row.terms for row in valid_rows), np.uint8
    ).reshape(-1, _NUM_TERMS)
    components = _randomized_svd(term_matrix, dimensions)
    vectors = np.concatenate(
        [_unit(block @ components) for block in _iter_row_blocks(term_matrix)]
    )
    return QualityModel(
        components, vectors, np.array([row.label for row in valid_rows])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 if the score is at least 0.5.

    The score is the mean label of the nearest examples, weighted by cosine similarity. Examples
    tied with the k-th neighbour are included. It depends only on the row's full ``text``, so
    duplicate rows get the same score. Null or blank text scores 0. Other text scores 0.5 if no
    example is similar to it or the model has no examples. Existing columns with the same names are
    overwritten. Empty input returns an empty result.
    """
    scored_df = docs.withColumn("score", _build_score_column(docs, model, neighbours))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, with columns unchanged."""
    return docs.where(_build_score_column(docs, model, neighbours) >= 0.5)


def _build_score_column(
    docs: DataFrame, model: QualityModel, neighbours: int
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: list[bytes]) -> pa.Array:
        components, example_vectors, labels = broadcast_model.value
        term_matrix = _build_term_matrix(texts)
        similarity_blocks = (
            _unit(block @ components) @ example_vectors.T
            for block in _iter_row_blocks(term_matrix)
        )
        scores = np.concatenate(
            [
                knn_weighted_vote(block, labels, neighbours)
                for block in similarity_blocks
            ]
        )
        return pa.array(np.where(term_matrix.any(axis=1), scores.round(9), 0.0))

    return make_text_udf(score_batch, "double")("text")


def knn_weighted_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the weighted mean label of the nearest examples for each row of ``similarities``."""
    num_rows = len(similarities)
    default_scores = np.full(len(similarities), 0.5)
    if not len(labels):
        return default_scores
    kth = max(len(labels) - neighbours, 0)
    cutoffs = np.maximum(
        np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
        _TIE_TOLERANCE,
    )
    row_idx, example_idx = np.divmod(
        np.flatnonzero(similarities >= cutoffs), len(labels)
    )
    weights = similarities[row_idx, example_idx]
    total_weight = np.bincount(row_idx, weights, num_rows)
    positive_weight = np.bincount(row_idx, weights * labels[example_idx], num_rows)
    return np.divide(
        positive_weight, total_weight, out=default_scores, where=total_weight > 0
    )


def _build_term_matrix(texts: list[bytes]) -> np.ndarray:
    """Build a document-term matrix with one row per text.

    Each value is the square root of the term's relative frequency within its feature group,
    quantized to the range 0-255.
    """
    matrix = np.zeros((len(texts), _NUM_TERMS), np.uint8)
    for row, text in zip(matrix, texts):
        word_hashes = hash_words(text)
        if len(word_hashes):
            word_counts = np.bincount(
                np.int64(word_hashes % _WORD_TERMS), minlength=_WORD_TERMS
            )
            feature_groups = (
                word_counts,
                _count_char_class_trigrams(text),
                _count_repeat_distances(word_hashes),
            )
            frequencies = np.concatenate(
                [counts / counts.sum() for counts in feature_groups]
            )
            row[:] = np.rint(255 * np.sqrt(frequencies))
    return matrix


def _count_char_class_trigrams(text: bytes) -> np.ndarray:
    """Count the occurrences of each character-class trigram."""
    class_ids = np.frombuffer(
        (b" %b " % text).translate(_BYTE_TO_CLASS), np.uint8
    ).astype(np.uint16)
    trigrams = class_ids[:-2] << 6 | class_ids[1:-1] << 3 | class_ids[2:]
    return np.bincount(trigrams, minlength=_PATTERN_TERMS)


def _count_repeat_distances(word_hashes: np.ndarray) -> np.ndarray:
    """Count words by distance to their previous occurrence; bin 0 means no recent occurrence."""
    distances = np.zeros(len(word_hashes), np.uint8)
    for distance in range(_DISTANCE_TERMS - 1, 0, -1):
        distances[distance:][
            word_hashes[distance:] == word_hashes[:-distance]
        ] = distance
    return np.bincount(distances, minlength=_DISTANCE_TERMS)


def _randomized_svd(term_matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors using randomized subspace iteration."""

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        return sum(block.T @ (block @ basis) for block in _iter_row_blocks(term_matrix))

    basis = np.random.default_rng(0).standard_normal((_NUM_TERMS, 2 * dimensions))
    for _ in range(4):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    return (
        basis
        @ np.linalg.eigh(basis.T @ multiply_by_gram(basis)).eigenvectors[
            :, -dimensions:
        ]
    )


def _iter_row_blocks(term_matrix: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, max(len(term_matrix), 1), _DOCUMENTS_PER_BLOCK):
        yield term_matrix[start : start + _DOCUMENTS_PER_BLOCK].astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
