"""Tests for secret scanning. All keys and passwords are synthetic."""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from holdback.llm.queries import secrets_report
from holdback.llm.secret_scan import CharacterClass, find_secrets, max_window_entropy
from tests.compare import explain_plan, collect_records

RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def rule_spans(text: str) -> list[dict]:
    spans = (
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    return sorted(spans, key=lambda span: span["start"])


def entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def test_sample_matches_reference_rules_without_python_udfs(spark, sample, sample_rows):
    report = secrets_report(spark, sample)
    texts = dict(sample_rows("documents", "doc_id", "text"))
    for row in collect_records(report):
        spans = rule_spans(texts.pop(row["doc_id"]))
        formatted_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        assert Counter({k: row[f"n_{k}"] for k in RULES}) == Counter(
            s["kind"] for s in spans
        )
        assert (row["base_sha256"], row["spans"]) == (
            sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
    assert not texts and "Python" not in explain_plan(report)


def test_fuzzed_texts_match_reference_rules(table):
    rng = Random(6)
    fragments = [
        *"=: '\"x😀",
        "token",
        "ApiKey=",
        "ſecret:",
        "AKIA",
        "Q7Q7Q7Q7",
        "0fa9c3b1d2e4",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    records = collect_records(find_secrets(table(list(enumerate(texts)))))
    assert [row["rule_spans"] for row in records] == [
        rule_spans(text) for text in texts
    ]
    assert all(span in row["spans"] for row in records for span in row["rule_spans"])
    assert {
        span["kind"] for row in records for span in row["rule_spans"]
    } == RULES.keys()


def test_max_window_entropy_matches_brute_force(table):
    rng = Random(7)
    tokens = ["".join(rng.choices("aaabcZ9+/", k=length)) for length in range(7, 90)]
    result = table(list(enumerate(tokens))).select(
        max_window_entropy(col("text"), 8).alias("bits")
    )
    expected = [
        max((entropy(t[n : n + 8]) for n in range(len(t) - 7)), default=None)
        for t in tokens
    ]
    assert [row["bits"] for row in collect_records(result)] == pytest.approx(expected)


@pytest.mark.parametrize(
    "letters", ["ABCDEF", string.ascii_lowercase, string.ascii_letters + "+/"]
)
def test_detects_random_tokens_of_each_character_class(table, letters):
    rng = Random(8)
    docs = [
        (n, f"use {''.join(rng.choices(letters + string.digits, k=32))}.")
        for n in range(300)
    ]
    spans = [row["spans"] for row in collect_records(find_secrets(table(docs)))]
    assert spans.count([{"start": 4, "end": 36, "kind": "entropy"}]) >= 294


def test_detects_high_entropy_window_at_any_offset_in_long_token(table):
    tokens = [f"{'a' * offset}9fQ2zR7xW4vB1nM6kJ0p{'a' * 40}" for offset in range(300)]
    strict_classes = [CharacterClass(r"\w+", 20, math.log2(20) - 1e-9)]
    result = find_secrets(
        table(list(enumerate(tokens))), strict_classes, allowed_tokens=()
    )
    assert all(row["spans"] for row in collect_records(result))


def test_allowlist_suppresses_benign_tokens_but_not_rule_matches(table):
    benign_tokens = [
        "Geschwindigkeitsbegrenzung",
        "AbstractSingletonProxyFactoryBean",
        "docs/api/v2/quick-brown-fox-jumps-2024",
        "3f2b8c1e-9d4a-4b7f-a6e5-0c1d2e3f4a5b",
        "sk_EXAMPLE9fQ2zR7xW4vB1nM6kJ",
        "data:image/png;base64,iVBORw0KGgoZ9fQ2zR7xW4vB1nM6kJ",
        "a1a1a1a1a1a1a1a1a1a1A1",
    ]
    docs = table(list(enumerate([*benign_tokens, "password=changeme"])))
    assert [len(row["spans"]) for row in collect_records(find_secrets(docs))] == [
        0
    ] * len(benign_tokens) + [1]


def test_edge_cases(table):
    trailing_secret = "aB3" * 50_000 + "9fQ2zR7xW4vB1nM6kJ0p"
    texts = [
        None,
        "",
        "token=abcdef",
        "token=abcdef",
        trailing_secret,
        "secret: hunter22 " * 20_000,
    ]
    docs = table(
        [(None, text, "old") for text in texts], "doc_id int, text string, spans string"
    )
    assert [len(row["spans"]) for row in collect_records(find_secrets(docs))] == [
        0,
        0,
        1,
        1,
        1,
        20_000,
    ]
    assert not collect_records(find_secrets(table([])))
