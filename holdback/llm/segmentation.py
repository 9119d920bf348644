"""Segment concatenated names, such as hostnames, into their most likely words.

The vocabulary of a large corpus does not fit in a single task's memory. Instead, each name's
substrings are joined to the vocabulary, so the Viterbi search receives only the words that occur in
that name.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from holdback.operators.skew import join_skewed
from holdback.storage.scratch import materialize

_MAX_WORD_LENGTH = 24
# Negative log-probability of an out-of-vocabulary word: a fixed penalty plus a cost per letter.
_UNKNOWN_COST, _LETTER_COST = 10.0, 2.0


def extract_letter_runs(text: Column | str) -> Column:
    """Extract lowercased runs of letters, splitting any run longer than a DNS label."""
    return regexp_extract_all(lower(text), lit(r"\p{L}{1,63}"), 0)


def train_unigram_model(*corpora: DataFrame) -> DataFrame:
    """Return each ``word`` in the corpora's ``text`` with its ``cost`` (negative log-probability).

    Corpora are weighted equally, so a large corpus does not dominate a small domain-specific one.
    """
    frequency_dfs = []
    for corpus in corpora:
        words = corpus.select(explode(extract_letter_runs("text")).alias("word"))
        counts = materialize(words.groupBy("word").count())
        total = counts.agg(F.sum("count")).first()[0] or 1
        frequency_dfs.append(
            counts.select("word", (col("count") / total / len(corpora)).alias("share"))
        )
    grouped_by_word = reduce(DataFrame.union, frequency_dfs).groupBy("word")
    return materialize(grouped_by_word.agg((-log(F.sum("share"))).alias("cost")))


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct ``name``, which must be a run of letters, into ``words``."""
    name = col("name")

    def get_substrings_at(start: Column) -> Column:
        max_length = least(lit(_MAX_WORD_LENGTH), length(name) - start + 1)
        return transform(
            sequence(lit(1), max_length), lambda n: substring(name, start, n)
        )

    substrings = flatten(transform(sequence(lit(1), length(name)), get_substrings_at))
    candidates = materialize(names.select(name).distinct()).select(
        name, explode(array_distinct(substrings)).alias("word")
    )
    known_words = collect_list(when(isnotnull("cost"), struct("word", "cost")))
    candidate_costs = join_skewed(candidates, unigrams, ["word"], "left")
    lattices = candidate_costs.groupBy(name).agg(known_words.alias("known"))

    @arrow_udf("array<string>")
    def segment_udf(letter_runs: pa.Array, cost_maps: pa.Array) -> pa.Array:
        segmentations = (
            viterbi(run.as_py(), dict(costs.as_py()))
            for run, costs in zip(letter_runs, cost_maps)
        )
        return pa.array(segmentations, pa.list_(pa.string()))

    return lattices.select(
        name, segment_udf(name, map_from_entries("known")).alias("words")
    )


def viterbi(name: str, word_costs: dict[str, float]) -> list[str]:
    """Return the minimum-cost segmentation, breaking ties by the longest last word."""
    min_costs, backpointers = [0.0], [0]
    for end in range(1, len(name) + 1):
        unknown_costs = (
            _UNKNOWN_COST + _LETTER_COST * (end - start) for start in range(end)
        )
        path_costs = [
            min_costs[start]
            + min(word_costs.get(name[start:end], math.inf), unknown_cost)
            for start, unknown_cost in enumerate(unknown_costs)
        ]
        min_costs.append(min(path_costs))
        backpointers.append(path_costs.index(min_costs[-1]))
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]
