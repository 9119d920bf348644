"""Naive Bayes text classifiers that predict missing ledger labels.

About a fifth of the labelled rows form a holdout set, on which each job computes, writes and logs
its accuracy. The model is a table of token counts joined to the texts, so it scales to any
vocabulary size. Weights are summed as decimals, so results do not depend on row order.
"""

import logging
import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    expr,
    format_string,
    isnull,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    substring,
    to_json,
    unhex,
    upper,
    when,
)

from holdback.operators.filters import filter_present
from holdback.operators.joins import attach_account_rules
from holdback.operators.lines import deduplicate_lines, get_withholdings
from holdback.operators.skew import join_skewed
from holdback.settings import DEFAULTS, Settings
from holdback.sinks.datasets import store_table
from holdback.sources.ledger import Source, open_ledger
from holdback.storage.scratch import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
SMOOTHING = Decimal("0.3")
_WEIGHT_TYPE = "decimal(18,12)"


def party_type_classifier(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Classify each party as an entity (J) or an individual (N) from its name and tax id."""
    name_tokens = _tokenize("party_name")
    tax_id_digits = regexp_extract("party_tax_id", "[1-9][0-9]*", 0)
    shape_features = array(
        format_string("words:%s", size(name_tokens)),
        format_string("id length:%s", length(tax_id_digits)),
        format_string("id starts:%s", substring(tax_id_digits, 1, 1)),
    )
    examples = (
        open_ledger(spark, source)
        .parties.withColumn(
            "label", expr("decode(party_type, 'J', 'J', 'P', 'J', 'N', 'N')")
        )
        .select(
            "party_id",
            _assign_split("party_id"),
            "label",
            concat(name_tokens, shape_features).alias("tokens"),
        )
    )
    entity_probability = F.round(coalesce(col("chances")["J"], lit(0.0)), 9)
    predictions = train_and_predict(examples).select(
        "party_id",
        "split",
        "label",
        when(entity_probability >= 0.5, "J").otherwise("N").alias("predicted"),
        entity_probability.alias("entity_probability"),
    )
    return _write_predictions(
        predictions, resolve_output_folder(spark, output, "models"), "party_types"
    )


def concept_from_memo(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Predict each withholding's tax concept from its memo, training on lines that have a rule.

    The train/test split is by voucher, so an entry's memo cannot leak into both sets.
    """
    ledger = open_ledger(spark, source)
    lines = filter_present(get_withholdings(ledger.movements, settings), "memo")
    labelled = attach_account_rules(lines, ledger.accounts, ledger.tax_rules, "left")
    examples = (
        deduplicate_lines(labelled, "voucher_id", "concept", "memo")
        .withColumnRenamed("concept", "label")
        .select(
            "movement_id",
            _assign_split("voucher_id"),
            "label",
            _tokenize("memo").alias("tokens"),
        )
    )
    predictions = train_and_predict(examples).drop("chances")
    return _write_predictions(
        predictions, resolve_output_folder(spark, output, "models"), "memo_concepts"
    )


def train_and_predict(examples: DataFrame) -> DataFrame:
    """Train on rows whose ``split`` is 'train', then predict ``label`` from ``tokens`` for all.

    The result replaces ``tokens`` with the ``predicted`` label and ``chances``, a map from label
    to probability. Both are null if the training set is empty.
    """
    passthrough_cols = examples.drop("tokens").columns
    normalized = examples.withColumn("tokens", sort_array(array_distinct("tokens")))
    examples = materialize(
        normalized.withColumn("text_id", unhex(sha2(to_json("tokens"), 256)))
    )
    train = examples.where("split = 'train'")
    label_counts = dict(sorted(train.groupBy("label").count().collect()))
    if not label_counts:
        return examples.selectExpr(
            *passthrough_cols,
            "string(NULL) AS predicted",
            "CAST(NULL AS map<string, double>) AS chances",
        )

    distinct_texts = materialize(
        examples.select("text_id", "tokens").dropDuplicates(["text_id"])
    )
    tokens = distinct_texts.select("text_id", explode_outer("tokens").alias("token"))
    log_scores = (
        coalesce(F.sum(col("weights")[index]).cast("double"), lit(0.0))
        + math.log(count)
        for index, count in enumerate(label_counts.values())
    )
    labels = lit(list(label_counts))
    predictions = (
        join_skewed(
            tokens,
            _compute_token_log_probs(train, list(label_counts)),
            ["token"],
            "left",
        )
        .groupBy("text_id")
        .agg(array(*log_scores).alias("scores"))
        .selectExpr(
            "text_id", "transform(scores, s -> exp(s - array_max(scores))) AS odds"
        )
        .withColumn("all_odds", expr("aggregate(odds, 0D, (a, b) -> a + b)"))
        .withColumn("chances", expr("transform(odds, o -> o / all_odds)"))
        .select(
            "text_id",
            labels[array_position("odds", 1.0) - 1].alias("predicted"),
            map_from_arrays(labels, "chances").alias("chances"),
        )
    )
    joined = join_skewed(examples.drop("tokens"), materialize(predictions), ["text_id"])
    return joined.select(*passthrough_cols, "predicted", "chances")


def _compute_token_log_probs(train: DataFrame, labels: list[str]) -> DataFrame:
    """Compute the smoothed log-probability of each training ``token`` under each label."""
    counts = materialize(
        train.select("label", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            array(*(count_if(col("label") == label) for label in labels)).alias(
                "counts"
            )
        )
    )
    smoothed = [col("counts")[index] + lit(SMOOTHING) for index in range(len(labels))]
    totals = counts.agg(*map(F.sum, smoothed)).first()
    log_probs = (
        log(count) - math.log(total or 1) for count, total in zip(smoothed, totals)
    )
    return counts.select(
        "token", array(*log_probs).cast(f"array<{_WEIGHT_TYPE}>").alias("weights")
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout size, the number of correct predictions and the accuracy."""
    return predictions.where("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "count_if(predicted = label) AS correct_rows",
        "try_divide(count_if(predicted = label), count(*)) AS accuracy",
    )


def _write_predictions(predictions: DataFrame, root: str, name: str) -> DataFrame:
    stored = store_table(predictions, root, name)
    metrics = store_table(
        compute_holdout_accuracy(stored), root, f"{name}_accuracy"
    ).first()
    logger.info(
        "%s: accuracy %s on %d held-out rows", name, metrics.accuracy, metrics.test_rows
    )
    return stored


def _tokenize(text_col: str) -> Column:
    lowercased = lower(upper(coalesce(text_col, lit(""))))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0)


def _assign_split(key_col: str) -> Column:
    is_holdout = col(key_col) % HOLDOUT_MODULUS == 0
    split = (
        when(isnull("label"), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    return split.alias("split")
