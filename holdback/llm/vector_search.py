"""Exact top-k search by integer inner product.

Vectors and queries are both cut into blocks. A task indexes one block of vectors and answers one
block of queries from it, so neither side is broadcast or has to fit in memory.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)

from holdback.llm.impact_index import ImpactIndex
from holdback.storage.scratch import materialize


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    skip_own_id: bool = True,
    components_per_block: int = 2**19,
) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A component x counts
    as floor(scale * x), and the score is the exact inner product. Ties go to the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component take no part. Of rows
    that share an id, the greatest vector counts. A shorter vector is padded with zeros. A query
    with fewer than ``k`` candidates gets them all, and an empty table gives no rows. Components so
    large that a score might not fit 64 bits are an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    indexed, asked = _quantize_vectors(vectors, scale), _quantize_vectors(
        queries, scale
    )
    shapes = [
        side.agg(count("*"), F.max(size("vector"))).first() for side in (indexed, asked)
    ]
    width = max(longest or 1 for _, longest in shapes)
    index_blocks, query_blocks = (
        ceil(rows * width / components_per_block) or 1 for rows, _ in shapes
    )

    def own(blocks: int) -> Column:
        return pmod(F.hash("id"), blocks)

    def every(blocks: int) -> Column:
        return explode(sequence(lit(0), lit(blocks - 1)))

    def search(block: pa.Table, questions: pa.Table) -> pa.Table:
        index = ImpactIndex(block["id"].to_numpy(), _to_matrix(block["vector"], width))
        found = [np.empty((3, 0), np.int64)]
        query_ids = questions["id"].to_pylist()
        for query_id, query in zip(query_ids, _to_matrix(questions["vector"], width)):
            ids, scores = index.top(query, k, query_id if skip_own_id else None)
            found.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(found)), names=["query_id", "vec_id", "score"])

    tile = ("index_block", "query_block")
    indexed = indexed.withColumns(
        dict(zip(tile, (own(index_blocks), every(query_blocks))))
    )
    asked = asked.withColumns(dict(zip(tile, (every(index_blocks), own(query_blocks)))))
    best_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        indexed.groupBy(*tile)
        .cogroup(asked.groupBy(*tile))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id", row_number().over(best_first).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _quantize_vectors(rows: DataFrame, scale: int) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    # NaN compares above infinity, and a null component makes the test null.
    finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return materialize(
        rows.where(isnotnull("vec_id") & finite)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(transform(F.max(embedding), lambda x: floor(x * scale)).alias("vector"))
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix
