"""Classify pages as allowed or blocked by URL.

Explicit rules take precedence. Other URLs are scored by multinomial naive Bayes over the words in
the segmented hostname and the path. Each distinct host is segmented only once, regardless of its
page count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdback.llm.columns import (
    nested_literal,
    let,
    lower_ascii,
    make_struct,
    text_or_empty,
    with_struct_fields,
)
from holdback.llm.segmentation import (
    extract_letter_runs,
    segment_names,
    train_unigram_model,
)
from holdback.operators.skew import join_skewed
from holdback.storage.scratch import materialize

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule matching ``host``, its subdomains and the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """Unigrams for hostname segmentation, plus the prior and per-word log-odds of blocking."""

    unigrams: DataFrame
    prior: float
    weights: dict[str, float]


def train_url_model(
    examples: DataFrame, corpus: DataFrame, max_examples: int = 50_000
) -> UrlModel:
    """Train a naive Bayes model on examples with a ``url`` and a ``blocked`` label.

    See ``examples.urls.generate_url_examples`` for sample input. At most ``max_examples`` rows are
    sampled by hash, which bounds the number of weights. Rows with a null in either column are
    dropped. Word frequencies come from the corpus ``text`` column and the example paths. With no
    examples, the model blocks nothing.
    """
    hash_ordered = (
        examples.select("url", "blocked")
        .dropna()
        .orderBy(xxhash64("url"), "url", "blocked")
    )
    sample = materialize(
        with_struct_fields(hash_ordered.limit(max_examples), _parse_host_and_path())
    )
    unigrams = train_unigram_model(corpus, sample.select(col("path").alias("text")))
    words = sample.join(_segment_hosts(sample, unigrams), "host").select(
        "blocked",
        explode(concat("host_words", extract_letter_runs("path"))).alias("word"),
    )
    class_count_aggs = (count_if("blocked"), count_if(~col("blocked")))
    word_counts = words.groupBy("word").agg(*class_count_aggs).collect()
    smoothed = np.array([row[1:] for row in word_counts]).reshape(-1, 2) + 1
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=0))
    weights = {
        row.word: float(log_probs[0] - log_probs[1])
        for row, log_probs in zip(word_counts, log_likelihoods)
    }
    num_blocked, num_allowed = sample.agg(*class_count_aggs).first()
    return UrlModel(unigrams, math.log((num_blocked + 1) / (num_allowed + 1)), weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``host``, ``path``, ``host_words``, ``block_probability``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``, with A-Z
    lowercased. The path runs from there to ``?`` or ``#``. The longest matching rule sets the
    verdict, with ties going to the first. If no rule matches, ``rule`` is null and the verdict is
    'block' when the probability is at least ``threshold``, otherwise 'allow'.

    A URL that is null or lacks ``://`` has an empty host and path and is scored by the prior alone.
    Each row is classified independently on its full URL. Existing columns with the output names are
    overwritten. Empty input produces an empty result.
    """
    parsed = with_struct_fields(pages.drop("host_words"), _parse_host_and_path())
    with_words = join_skewed(parsed, _segment_hosts(parsed, model.unigrams), ["host"])
    words = concat("host_words", extract_letter_runs("path"))
    log_odds = model.prior + _sum_word_weights(words, model.weights)
    scored = with_words.withColumn("block_probability", 1 / (1 + exp(-log_odds)))
    model_verdict = when(col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    decision = let(
        _find_longest_matching_rule(rules),
        lambda rule: make_struct(
            rule=concat(rule["host"], rule["path"]),
            verdict=coalesce(rule["verdict"], model_verdict),
        ),
    )
    return with_struct_fields(scored, decision)


def _parse_host_and_path() -> Column:
    host, path = (
        regexp_extract(text_or_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    return make_struct(host=lower_ascii(host), path=path)


def _segment_hosts(parsed: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct ``host`` into an ordered ``host_words`` array."""
    hosts = parsed.select("host").distinct()
    names = materialize(
        hosts.select(
            "host", posexplode_outer(extract_letter_runs("host")).alias("at", "name")
        )
    )
    segmented = materialize(segment_names(names.dropna(), unigrams))
    sorted_segments = sort_array(
        collect_list(when(isnotnull("words"), struct("at", "words")))
    )
    by_host = join_skewed(names, segmented, ["name"], "left").groupBy("host")
    return materialize(
        by_host.agg(flatten(sorted_segments["words"]).alias("host_words"))
    )


def _sum_word_weights(words: Column, weights: dict[str, float]) -> Column:
    vocabulary = pa.array(weights, pa.string())
    weight_values = np.array([*weights.values(), 0.0])

    @arrow_udf("double")
    def sum_weights(word_lists: pa.Array) -> pa.Array:
        word_ids = (
            pc.index_in(word_lists.flatten(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        row_ids = np.repeat(np.arange(len(word_lists)), word_lists.value_lengths())
        return pa.array(
            np.bincount(row_ids, weight_values[word_ids], len(word_lists)), pa.float64()
        )

    return sum_weights(words)


def _find_longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = nested_literal(
        [rule._asdict() for rule in longest_first],
        "array<struct<verdict string, host string, path string>>",
    )

    def matches_url(rule: Column) -> Column:
        dotted_host, suffix = (
            concat(lit("."), host) for host in (col("host"), rule["host"])
        )
        return dotted_host.endswith(suffix) & col("path").startswith(rule["path"])

    return get(F.filter(rule_array, matches_url), 0)
