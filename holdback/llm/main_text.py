"""Extract the main text of web pages.

Each page is parsed into flat text blocks. A decision tree classifies each block by its word count
and link density, those of its two neighbours, and the enclosing markup. Only parsing needs a Python
UDF; feature extraction, prediction and concatenation are column expressions, with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    format_string,
    get,
    inline,
    lit,
    nvl,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from holdback.llm.batches import make_text_udf
from holdback.llm.columns import let, make_struct, temp_column_name
from holdback.llm.html_blocks import FRAME, UNMARKED, extract_text_blocks
from holdback.llm.trees import Tree, fit_tree, predict_ensemble

_BLOCKS_SCHEMA = (
    "array<struct<text string, words int, link_density double, tag string, zone int,"
    " container int, bulk double>>"
)
# A form or "sidebar" with far more words than this may actually be a wrapper around the article.
_TYPICAL_BOILERPLATE_WORDS = 80
# A split that corrects fewer blocks than this is overfitting to a few pages.
_MIN_GAIN = 6


def train_block_tree(
    examples: DataFrame, depth: int = 7, max_blocks: int = 50_000
) -> Tree:
    """Train a block classifier on ``html`` and its known ``main_text``.

    See ``examples.pages.generate_page_examples`` for sample input. A block is labelled as main
    content if its text occurs in ``main_text``. At most ``max_blocks`` are used, sampled by hash.
    Nulls in either column are treated as empty. With no training blocks, the tree keeps everything.
    """
    blocks = col("blocks")
    main_text = format_string(" %s ", nvl("main_text", lit("")))

    def label_block(block: Column, features: Column) -> Column:
        is_main = main_text.contains(format_string(" %s ", block["text"]))
        return make_struct(features=features, label=is_main.cast("double"))

    sample = (
        examples.select(
            "main_text", xxhash64("html").alias("draw"), _parse_blocks().alias("blocks")
        )
        .select(
            "draw", inline(zip_with(blocks, _extract_features(blocks), label_block))
        )
        .orderBy("draw", "features", "label")
        .limit(max_blocks)
        .collect()
    )
    if not sample:
        return Tree([], [], [1.0])
    _, features, labels = map(np.array, zip(*sample))
    return fit_tree(features, labels, np.ones(len(labels)), depth, min_gain=_MIN_GAIN)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add ``text``: the main content blocks of the full ``html``, space-joined in page order.

    HTML entities are decoded and whitespace within a block is collapsed. Malformed markup is parsed
    on a best-effort basis. Null or empty html, or a page with no main content, gives an empty
    string. Rows are processed independently. An existing ``text`` column is overwritten, and empty
    input produces no rows.
    """
    blocks_col_name = temp_column_name()
    blocks = col(blocks_col_name)
    main_texts = zip_with(
        blocks,
        _extract_features(blocks),
        lambda block, features: when(
            predict_ensemble([tree], features) >= 0.5, block["text"]
        ),
    )
    return (
        pages.withColumn(blocks_col_name, _parse_blocks())
        .withColumn("text", array_join(main_texts, " "))
        .drop(blocks_col_name)
    )


def _parse_blocks() -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))

    def parse_batch(pages: list[bytes]) -> pa.Array:
        return pa.array(
            [extract_text_blocks(html.decode(errors="replace")) for html in pages],
            arrow_type,
        )

    return make_text_udf(parse_batch, _BLOCKS_SCHEMA)("html")


def _extract_features(blocks: Column) -> Column:
    """Return a numeric feature vector for each block.

    Zone, container and bulk features are relative to the page's highest-scoring run of blocks. A
    run's score is its bulk (non-link word count), doubled for each zone level above ``UNMARKED``.
    """

    def build_feature_vector(block: Column, index: Column, best_run: Column) -> Column:
        def compute_metrics(target: Column) -> list[Column]:
            in_best_zone = (target["zone"] == best_run["zone"]).cast("int")
            bulk_ratio = in_best_zone * try_divide(target["bulk"], best_run["bulk"])
            in_best_container = in_best_zone * (
                target["container"] == best_run["container"]
            ).cast("int")
            size_metrics = [
                target["words"],
                target["link_density"],
                bulk_ratio,
                in_best_container * target["bulk"],
            ]
            return [in_best_zone, *size_metrics]

        block_metrics = compute_metrics(block)
        values = (
            block_metrics[0] * block["zone"],
            *block_metrics,
            *compute_metrics(get(blocks, index - 1)),
            *compute_metrics(get(blocks, index + 1)),
            block["tag"] == "h1",
            block["tag"] == "div",
        )
        return array(*(coalesce(value.cast("double"), lit(0.0)) for value in values))

    def score_run(block: Column) -> Column:
        zone, bulk = block["zone"], block["bulk"]
        boilerplate_weight = when(
            zone == FRAME, (bulk - _TYPICAL_BOILERPLATE_WORDS) / 8
        )
        weight = when(zone >= UNMARKED, bulk * F.pow(lit(2), zone)).otherwise(
            boilerplate_weight
        )
        run = make_struct(
            weight=weight, zone=zone, bulk=bulk, container=block["container"]
        )
        return when(weight > 0, run)

    best_run = array_max(transform(blocks, score_run))
    return let(
        best_run,
        lambda best: transform(
            blocks, lambda block, index: build_feature_vector(block, index, best)
        ),
    )
