"""Mix sources to target weights using systematic sampling.

Within each source, take the cumulative sum of the documents' expected copies and add one random
offset. A document is sampled once for each integer that its interval of the sum crosses. Ordering
by size keeps each source's word count within one document of its target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from holdback.llm.cells import Cells
from holdback.llm.columns import (
    create_literal_df,
    make_struct,
    text_or_empty,
    temp_column_name,
)
from holdback.operators.ordered import (
    with_sliced_window_measures,
    running_count,
    running_sum,
)
from holdback.operators.skew import join_skewed
from holdback.storage.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "copies")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are order-independent, so adjacent intervals share exactly the same boundary.
_COPIES = "decimal(18,12)"
_SUM_OF_COPIES = "decimal(28,12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    ``docs`` must have ``doc_id``, ``text`` and ``source``. The word budget is ``share`` of the
    corpus, allocated to sources by weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed by weight among sources still below their cap. ``weights``
    is either a mapping from source to weight (default 0) or a sequence assigned cyclically to the
    sources in code point order, nulls last.

    A null source is treated as a regular source. Null or empty text has size 0, and a source with
    no words gets no copies. Every row counts as a document, including duplicates and rows with a
    null id. Ties in size are broken by a hash of seed, id and text, so results are deterministic
    under any partitioning. Existing columns with the same names are overwritten. Empty input
    returns an empty plan.
    """
    return _add_sampling_plan(
        docs, weights, share, max_epochs, seed, dict(zip(_PLAN_COLUMNS, _PLAN_COLUMNS))
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row ``copies`` times, as computed by :func:`plan_mix`, with columns unchanged."""
    copies_col = temp_column_name()
    plan_df = _add_sampling_plan(
        docs, weights, share, max_epochs, seed, {"copies": copies_col}
    )
    return plan_df.withColumn(
        copies_col, explode(array_repeat(lit(0), copies_col))
    ).drop(copies_col)


def _add_sampling_plan(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: float,
    seed: int,
    output_columns: Mapping[str, str],
) -> DataFrame:
    """Add the plan fields in ``output_columns``, which maps each field to its output name."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs <= 0:
        raise ValueError(
            "a mix needs weights and a share of 0 or more, and max_epochs above 0"
        )
    cells = Cells(
        docs,
        xxhash64(lit(seed), "doc_id", "text"),
        # Wrap the source in a struct so that nulls sort last and the join key is null-safe.
        source=make_struct(missing=isnull("source"), name=text_or_empty("source")),
        size=regexp_count(text_or_empty("text"), lit(_WORD_PATTERN)).cast("long"),
    )
    sources = cells.counts.groupBy("source").agg(
        expr("sum(size * rows) AS source_size")
    )
    targets = _compute_word_targets(
        materialize(_assign_weights(sources, weights)), share, max_epochs
    )
    sampling_rates = targets.withColumns(
        {
            "rate": coalesce(try_divide("target", "source_size"), lit(0)).cast(_COPIES),
            "offset": (pmod(xxhash64(lit(seed), "source"), 10**12) / 10**12).cast(
                _COPIES
            ),
        }
    )
    expected_copies = col("rate") * col("rows").cast("decimal(14,0)")
    cumulative_df = with_sliced_window_measures(
        join_skewed(cells.counts, sampling_rates, ["source"]),
        ["source"],
        ["size", "tie_range"],
        through=running_sum(expected_copies),
    )
    preceding_sum = col("through").cast(_SUM_OF_COPIES) - expected_copies
    cell_starts = cumulative_df.withColumn(
        "start", (preceding_sum + col("offset")).cast(_SUM_OF_COPIES)
    )

    def build_row_plan(cell: Column, row_index: Column) -> Column:
        start = cell["start"] + cell["rate"] * row_index
        copies = (floor(start + cell["rate"]) - floor(start)).cast("int")
        plan = {name: cell[name] for name in ("size", "source_size", "target")}
        plan |= {"taken": copies * cell["size"], "copies": copies}
        return make_struct(
            **{name: plan[field] for field, name in output_columns.items()}
        )

    return cells.describe_rows(cell_starts, build_row_plan)


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = (
            {
                "source": {"missing": name is None, "name": name or ""},
                "weight": float(weight),
            }
            for name, weight in weights.items()
        )
        schema = "source struct<missing boolean, name string>, weight double"
        weights_df = create_literal_df(sources.sparkSession, rows, schema)
        return sources.join(weights_df, "source", "left").fillna(0.0, "weight")
    weight_array = lit([float(weight) for weight in weights])
    ranked_df = with_sliced_window_measures(
        sources, [], ["source"], place=running_count()
    )
    return ranked_df.withColumn(
        "weight", weight_array[(col("place") - 1) % len(weights)]
    ).drop("place")


def _compute_word_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling.

    Increase the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(max_epochs)
    per_weight = 0.0
    while True:
        is_capped = cap <= per_weight * col("weight")
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_per_weight is None or next_per_weight <= per_weight:
            return sources.withColumn("target", least(cap, per_weight * col("weight")))
        per_weight = next_per_weight
