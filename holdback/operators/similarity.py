"""An exact edit-distance similarity join on names that avoids comparing all pairs.

Each name is split into segments. Two edits affect at most two segments, so a name within that
distance still contains all the others, in order and at nearly the same offsets. A *signature* is a
name with two segments omitted. It acts as a blocking key: only names that share one are compared.

Many names that differ in the same place share a signature. Such an oversized block is not compared
pairwise. Its members differ only in the omitted text, so the search is repeated within the block,
on just the substring of that text in which they differ.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    broadcast,
    col,
    count,
    expr,
    least,
    length,
    levenshtein,
    reverse,
    split,
    zip_with,
)

from holdback.operators.sizing import reads_little, repartition_across_cores
from holdback.operators.skew import join_skewed
from holdback.storage.scratch import materialize

NUM_SEGMENTS = 4
MAX_EDITS = 2


def fuzzy_match_names(
    names: DataFrame, known_names: DataFrame, max_cost_ratio: float = 4
) -> DataFrame:
    """Return each ``name`` and known ``match`` with a Levenshtein ``distance`` of at most 2.

    Both inputs have one column of distinct strings. A block is oversized if it needs more than
    ``max_cost_ratio`` comparisons for each signature that subdividing it would generate. This
    threshold affects only performance, never the result.
    """
    probe_texts, entry_texts = (
        side.toDF("name").dropna().selectExpr("name", "0L AS signature", "name AS text")
        for side in (names, known_names)
    )
    probe_fanout, entry_fanout = (
        len(_enumerate_segment_omissions(edited)) for edited in (True, False)
    )
    is_costly = f"probes * entries > {max_cost_ratio} * (probes * {probe_fanout} + entries * {entry_fanout})"
    # Omitting two segments can omit all of a two-character string, so it might never shrink.
    # The length check guarantees that the loop terminates.
    is_oversized = f"{is_costly} AND longest > {MAX_EDITS} AS crowded"
    match_dfs = []
    while True:
        probes, entries = _generate_signatures(
            probe_texts, edited=True
        ), _generate_signatures(entry_texts, edited=False)
        probe_counts = probes.groupBy("signature").agg(
            expr("double(count(*)) AS probes")
        )
        entry_stats = entries.groupBy("signature").agg(
            count("*").alias("entries"), F.max(length("text")).alias("longest")
        )
        # Force a sort-merge join: Spark estimates the size of the signatures from their source
        # names, and so might broadcast them.
        block_stats = probe_counts.hint("merge").join(entry_stats, "signature")
        blocks = materialize(block_stats.selectExpr("signature", is_oversized))
        probes, entries = (
            materialize(_join_signatures(s, blocks)) for s in (probes, entries)
        )
        match_dfs.append(
            _verify_candidates(
                probes.where("NOT crowded"), entries.where("NOT crowded")
            )
        )
        if blocks.where("crowded").isEmpty():
            break
        probe_texts, entry_texts = _strip_common_affixes(
            probes.where("crowded"), entries.where("crowded")
        )
    pairs = reduce(DataFrame.union, match_dfs).distinct()
    distance = levenshtein("name", "match", MAX_EDITS)
    return pairs.withColumn("distance", distance).where("distance >= 0")


def _strip_common_affixes(*sides: DataFrame) -> list[DataFrame]:
    """Strip from each ``text`` the prefix and suffix common to all texts with its signature."""

    def common_prefix_length(text: Column) -> Column:
        # The common prefix of a group equals that of its lexicographic minimum and maximum.
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        chars_equal = zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b))
        return (array_position(array_append(chars_equal, False), False) - 1).cast("int")

    min_length = F.min(length("text"))
    prefix_length = least(common_prefix_length(col("text")), min_length)
    suffix_length = least(
        common_prefix_length(reverse("text")), min_length - prefix_length
    )
    blocks = reduce(DataFrame.union, sides).groupBy("signature")
    affix_lengths = materialize(
        blocks.agg(prefix_length.alias("prefix"), suffix_length.alias("suffix"))
    )
    stripped_text = "substr(text, prefix + 1, length(text) - prefix - suffix) AS text"
    return [
        _join_signatures(side, affix_lengths)
        .selectExpr("name", "signature", stripped_text)
        .distinct()
        for side in sides
    ]


def _join_signatures(df: DataFrame, materialized_df: DataFrame) -> DataFrame:
    if reads_little(materialized_df):
        return df.join(broadcast(materialized_df), "signature")
    return join_skewed(df, materialized_df.hint("merge"), ["signature"])


def _verify_candidates(probes: DataFrame, entries: DataFrame) -> DataFrame:
    candidates = entries.selectExpr("signature", "name AS match", "text AS match_text")
    pairs = _join_signatures(candidates, probes.select("signature", "name", "text"))
    # The names are otherwise equal, so comparing the short omitted text rejects most pairs cheaply.
    return pairs.where(levenshtein("text", "match_text", MAX_EDITS) >= 0).select(
        "name", "match"
    )


def _generate_signatures(texts: DataFrame, edited: bool) -> DataFrame:
    """Generate each text's signatures or, if ``edited``, those of any text it could be an edit of.

    Each new signature refines the input ``signature``, and ``text`` becomes the omitted text.
    """
    omissions = ", ".join(
        f"struct{omission}" for omission in _enumerate_segment_omissions(edited)
    )
    # Segment boundaries are computed from ``size``, the length of the known text.
    start, middle_start, middle_end, end = (
        f"int(({segment}) * size DIV {NUM_SEGMENTS})"
        for segment in ("one", "one + 1", "other", "other + 1")
    )
    middle_size = f"{middle_end} - {middle_start}"
    middle = f"substr(text, {middle_start} + shift + 1, {middle_size})"
    retained_parts = f"left(text, {start}), {middle}, right(text, size - {end})"
    span = f"substr(text, {start} + 1, {end} + growth - {start})"
    omitted_text = (
        f"overlay({span}, '', {middle_start} + shift - {start} + 1, {middle_size})"
    )
    return (
        repartition_across_cores(texts, "name")
        .selectExpr("*", "length(text) AS own_size")
        .selectExpr("*", f"inline(array({omissions})) AS (one, other, shift, growth)")
        .withColumn("size", expr("own_size - growth"))
        .where("size >= 0")
        .selectExpr(
            "name",
            f"xxhash64(signature, size, one, other, {retained_parts}) AS signature",
            f"{omitted_text} AS text",
        )
    )


def _enumerate_segment_omissions(edited: bool) -> list[tuple[int, int, int, int]]:
    """List each pair of omitted segments with the middle text's shift and the change in length."""
    omissions = []
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        if not edited:
            offsets = [(0, 0)]
        elif second == first + 1:
            # Adjacent segments have no text between them, and both edits may fall in one segment.
            offsets = [(0, length_delta) for length_delta in range(-2, 3)]
        else:
            offsets = [
                (delta_a, delta_a + delta_b)
                for delta_a, delta_b in product((-1, 0, 1), repeat=2)
            ]
        omissions += [
            (first, second, shift, length_delta) for shift, length_delta in offsets
        ]
    return omissions
