from pyspark.sql.functions import col

from holdback.llm.columns import prefix_scan
from holdback.llm.spans import add_uncovered_spans, format_spans, find_matches, redact
from tests.compare import collect_records

SPANS_TYPE = "array<struct<start int, end int, kind string>>"


def collect_values(df, expression) -> list:
    return [
        row["value"] for row in collect_records(df.select(expression.alias("value")))
    ]


def test_prefix_scan_computes_cumulative_sums_for_any_length(table):
    arrays_df = table([([1] * length,) for length in range(35)], "ones array<int>")
    sums = collect_values(arrays_df, prefix_scan(col("ones"), lambda a, b: a + b))
    assert sums == [list(range(1, length + 1)) for length in range(35)]


def test_find_matches_returns_code_point_offsets_and_context(table):
    [matches] = collect_values(
        table([(1, "12😀\x01 345")]), find_matches(col("text"), "[0-9]+")
    )
    assert [(m["start"], m["end"], m["text"]) for m in matches] == [
        (0, 2, "12"),
        (5, 8, "345"),
    ]
    assert matches[1]["before"].startswith("12😀") and matches[0]["after"].endswith(
        "345"
    )


def test_drops_candidate_spans_contained_in_other_spans(table):
    confirmed = [(2, 9, "a"), (3, 4, "b")]
    candidates = [(2, 9, "c"), (5, 6, "d"), (8, 12, "f"), (8, 12, "e")]
    spans_df = table(
        [(confirmed, candidates)], f"certain {SPANS_TYPE}, proposed {SPANS_TYPE}"
    )
    merged = format_spans(add_uncovered_spans(col("certain"), col("proposed")))
    assert collect_values(spans_df, merged) == ["a:2:9,b:3:4,f:8:12"]


def test_redact_merges_overlapping_spans(table):
    cases = [
        ("😀bcdefgh", [(6, 8, "z"), (1, 4, "x"), (2, 5, "y")]),
        ("abc", []),
        (None, []),
    ]
    texts_df = table(cases, f"text string, spans {SPANS_TYPE}")
    assert collect_values(texts_df, redact("text", "spans")) == [
        "😀[x]f[z]",
        "abc",
        None,
    ]
