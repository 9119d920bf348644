"""Detect benchmark contamination in training documents.

The benchmark's word n-grams are indexed for Wu-Manber search and broadcast, so the search only
scans the corpus. Words are dictionary-encoded rather than hashed, so matches are exact.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    collect_list,
    flatten,
    floor,
    inline,
    nvl,
    octet_length,
    size,
    sort_array,
)

from holdback.llm.batches import to_list_array, to_struct_array, make_text_udf
from holdback.llm.columns import make_struct, temp_column_name, with_struct_fields
from holdback.llm.text_keys import join_to_corpus, text_digest
from holdback.llm.wu_manber import PatternTable, build_pattern_table, search
from holdback.operators.ordered import with_sliced_window_measures, running_sum
from holdback.storage.scratch import materialize, temporary_tables

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
).lower()
_HIT_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    bytes_per_pass: int = 4 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated`` to every row.

    ``docs`` requires a ``text`` column; ``benchmark`` requires ``item_id`` and ``text``. Words are
    runs of digits, letters and non-ASCII characters, with A-Z lowercased. Every n-gram of
    ``window`` words in an item is searched for; shorter items are matched in full. ``hit_words``
    holds the zero-based positions of the matched words, and ``item_ids`` the matched items, sorted
    as strings. A document is contaminated if it has hits covering at least ``min_percent`` percent
    of its words.

    At most ``bytes_per_pass`` of the benchmark, plus one item, is broadcast at a time. A larger
    benchmark takes several corpus scans and gives the same result. Only the hits from those scans
    are materialized, and they are joined to the corpus once.

    Null and empty texts have no words in either input. An item with a null id produces hits but is
    omitted from ``item_ids``, and duplicate items are listed once. Each row of ``docs`` is
    evaluated independently on its full text. Existing columns with the output names are
    overwritten. An empty benchmark produces no hits, and empty ``docs`` produces no rows.
    """
    match_col_name = temp_column_name()
    match_col = col(match_col_name)
    result = make_struct(
        n_words=match_col["n_words"],
        n_hit=size(match_col["hit_words"]).cast("long"),
        hit_words=sort_array(match_col["hit_words"]),
        item_ids=sort_array(match_col["item_ids"]),
        contaminated=_is_contaminated(match_col, min_percent),
    )
    return with_struct_fields(
        _scan(docs, benchmark, window, bytes_per_pass, match_col_name), result
    ).drop(match_col_name)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    bytes_per_pass: int = 4 * 2**20,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, leaving the columns unchanged."""
    match_col_name = temp_column_name()
    scanned_df = _scan(docs, benchmark, window, bytes_per_pass, match_col_name)
    return scanned_df.where(~_is_contaminated(col(match_col_name), min_percent)).drop(
        match_col_name
    )


def _is_contaminated(match_col: Column, min_percent: int) -> Column:
    hit_count = size(match_col["hit_words"]).cast("long")
    return (hit_count > 0) & (100 * hit_count >= min_percent * match_col["n_words"])


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    bytes_per_pass: int,
    match_col_name: str,
) -> DataFrame:
    first_chunk, *other_chunks = _split_benchmark(benchmark, bytes_per_pass)
    if not other_chunks:
        return docs.withColumn(
            match_col_name, _match_benchmark_items(first_chunk, window)
        )

    digest_col_name = temp_column_name()
    prior_hits_name = temp_column_name()
    hits_df = _find_hits_by_text(docs, other_chunks, window).toDF(
        digest_col_name, prior_hits_name
    )
    joined_df = join_to_corpus(
        docs.withColumn(digest_col_name, text_digest()),
        hits_df,
        digest_col_name,
        "left",
    )
    match_col = col(match_col_name)
    merged_hits = {
        key: nvl(array_union(match_col[key], col(prior_hits_name)[key]), match_col[key])
        for key in _HIT_COLUMNS
    }
    return (
        joined_df.withColumn(
            match_col_name, _match_benchmark_items(first_chunk, window)
        )
        .withColumn(
            match_col_name, make_struct(n_words=match_col["n_words"], **merged_hits)
        )
        .drop(digest_col_name, prior_hits_name)
    )


def _find_hits_by_text(
    docs: DataFrame, chunks: list[DataFrame], window: int
) -> DataFrame:
    """Return the digest and merged hits of each text that matches any benchmark chunk."""

    def find_chunk_hits(chunk: DataFrame) -> DataFrame:
        # A plain filter would be pushed down, making Spark evaluate the search UDF twice.
        matches = F.filter(
            array(_match_benchmark_items(chunk, window)),
            lambda x: size(x["hit_words"]) > 0,
        )
        hits_df = docs.select("text", inline(matches)).select(
            text_digest().alias("digest"), *_HIT_COLUMNS
        )
        return materialize(hits_df.dropDuplicates(["digest"]))

    # Each text has at most one row per chunk, regardless of how many duplicates it has.
    merged_hits = {
        key: array_distinct(flatten(collect_list(key))) for key in _HIT_COLUMNS
    }
    with temporary_tables(docs.sparkSession) as persist_result:
        chunk_hits_df = reduce(DataFrame.union, map(find_chunk_hits, chunks))
        return persist_result(
            chunk_hits_df.groupBy("digest").agg(
                make_struct(**merged_hits).alias("hits")
            )
        )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    items_df = benchmark.select(col("item_id").cast("string"), "text").where(
        "text <> ''"
    )
    text_bytes = octet_length("text")
    if (items_df.agg(F.sum(text_bytes)).first()[0] or 0) <= max_bytes:
        yield items_df
        return
    cumulative_df = with_sliced_window_measures(
        items_df.distinct(), [], items_df.columns, through=running_sum(text_bytes)
    )
    chunked_df = materialize(
        cumulative_df.withColumn(
            "part", floor((col("through") - text_bytes) / max_bytes)
        )
    )
    for (chunk_id,) in chunked_df.select("part").distinct().collect():
        yield chunked_df.where(col("part") == chunk_id).select(*items_df.columns)


def _match_benchmark_items(items_df: DataFrame, window: int) -> Column:
    index = items_df.sparkSession.sparkContext.broadcast(
        _build_pattern_index(items_df.collect(), window)
    )
    result_type = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return make_text_udf(
        lambda texts: _search_patterns(texts, *index.value), result_type
    )("text")


def _build_pattern_index(
    items: list[tuple[str | None, str]], window: int
) -> tuple[dict, list]:
    """Build the vocabulary and, per n-gram length, a pattern table and each pattern's item ids.

    Each length gets its own table because a table's shortest pattern limits all of its shifts.
    """
    vocabulary = {}
    ngrams_by_length = defaultdict(list)
    for item_id, text in items:
        if token_ids := [
            vocabulary.setdefault(word, len(vocabulary) + 1)
            for word in _tokenize(text.encode())
        ]:
            length = min(window, len(token_ids))
            ngrams_by_length[length].append(
                (item_id, sliding_window_view(np.int32(token_ids), length))
            )

    tables = []
    for entries in ngrams_by_length.values():
        item_ids, ngrams = zip(*entries)
        patterns, pattern_ids = np.unique(
            np.concatenate(ngrams), axis=0, return_inverse=True
        )
        ngram_item_ids = np.repeat(
            np.array(item_ids, object), [len(item_ngrams) for item_ngrams in ngrams]
        )
        item_offsets = np.concatenate([[0], np.cumsum(np.bincount(pattern_ids))])
        tables.append(
            (
                tuple(build_pattern_table(patterns)),
                ngram_item_ids[np.argsort(pattern_ids)],
                item_offsets,
            )
        )
    return vocabulary, tables


def _search_patterns(
    texts: list[bytes], vocabulary: dict, tables: list
) -> pa.StructArray:
    # Append an empty sentinel to each text. Its id, 0, is in no pattern, so no match spans texts.
    tokenized = [[*_tokenize(text), b""] for text in texts]
    lengths = np.array([len(words) for words in tokenized], np.int64)
    token_ids = np.fromiter(
        map(vocabulary.get, chain(*tokenized), repeat(0)), np.int32, lengths.sum()
    )
    text_indices = np.repeat(np.arange(len(texts)), lengths)

    is_hit = np.zeros(len(token_ids), bool)
    matched_items = [set() for _ in texts]
    for table_fields, item_ids, item_offsets in tables:
        table = PatternTable(*table_fields)
        starts, pattern_ids = search(table, token_ids)
        for offset in range(table.patterns.shape[1]):
            is_hit[starts + offset] = True
        for text_index, pattern_id in set(
            zip(text_indices[starts].tolist(), pattern_ids.tolist())
        ):
            matched_items[text_index].update(
                item_ids[item_offsets[pattern_id] : item_offsets[pattern_id + 1]]
            )

    hits = np.flatnonzero(is_hit)
    positions = hits - (np.cumsum(lengths) - lengths)[text_indices[hits]]
    return to_struct_array(
        n_words=lengths - 1,
        hit_words=to_list_array(
            np.int32(positions), np.bincount(text_indices[hits], minlength=len(texts))
        ),
        item_ids=pa.array(
            [list(ids - {None}) for ids in matched_items], pa.list_(pa.string())
        ),
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
