"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from holdback.llm.examples.personal_data import generate_personal_data_examples
from holdback.llm.personal_data import find_personal_data, train_personal_data_model
from holdback.llm.queries import personal_data_report
from holdback.llm.spans import redact
from tests.compare import explain_plan, collect_records, rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def rule_spans(text: str) -> list[dict]:
    return [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_personal_data_model(generate_personal_data_examples(spark))


def test_sample_matches_reference_rules_without_python_udfs(spark, sample, sample_rows):
    report = personal_data_report(spark, sample)
    texts = dict(sample_rows("documents", "doc_id", "text"))
    for row in collect_records(report):
        text = texts.pop(row["doc_id"])
        spans = rule_spans(text)
        formatted_spans = ["{kind}:{start}:{end}".format(**span) for span in spans]
        assert Counter({k: row[f"n_{k}"] for k in RULES}) == Counter(
            s["kind"] for s in spans
        )
        assert (
            row["base_sha256"] == sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert spans or len(extract_digits(text)) > 12 or not row["spans"]
    assert not texts and "Python" not in explain_plan(report)


def test_fuzzed_texts_match_reference_rules(table, model):
    rng = Random(5)
    fragments = [
        *"a_.@+- (é😀\x01",
        "b@c.d",
        "1.2",
        ".255",
        ".256",
        ".0007",
        "+1 555",
        "4111 1111",
        "11111111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    records = collect_records(find_personal_data(table(list(enumerate(texts))), model))
    assert [row["rule_spans"] for row in records] == [
        rule_spans(text) for text in texts
    ]
    assert all(span in row["spans"] for row in records for span in row["rule_spans"])
    assert {
        span["kind"] for row in records for span in row["rule_spans"]
    } == RULES.keys()


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_personal_data_examples(spark, 1000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    records = collect_records(find_personal_data(examples, model))
    true_positives = sum(
        span in row["spans"] for row in records for span in row["truth"]
    )
    assert true_positives >= 0.95 * sum(len(row["truth"]) for row in records)
    assert true_positives >= 0.95 * sum(len(row["spans"]) for row in records)


def test_uses_context_to_distinguish_pii_from_other_numbers(table, model):
    cases = {
        "Please call 2025550143 after six.": "Please call [phone] after six.",
        "Your order 2025550143 has left.": None,
        "Desk (202) 555-0143, or kim [at] example [dot] org": "Desk [phone], or [email]",
        "Charged to 3782 822463 10005 from 2001:db8::8a2e:370:7334": "Charged to [card] from [ip]",
        "Ask josé@exämple.org, or иван@пример.example.": "Ask [email], or [email].",
        "See françois.dupont@example.com": "See [email]",
        "+1 (202) 555-0143 4111111111111111": "[phone] [card]",
        "On 2021-03-14 at 10:30:15 some 1 250 000 people looked at index.html": None,
    }
    result = find_personal_data(table(list(enumerate(cases))), model)
    redacted_df = result.select("text", redact("text", "spans").alias("redacted"))
    assert dict(rows(redacted_df).keys()) == {
        text: expected or text for text, expected in cases.items()
    }


def test_edge_cases(table, model):
    repetitive_text = (
        f"{'a' * 200_000} @ {'1' * 200_000} {'1 ' * 50_000} x@{'b.' * 50_000}c"
    )
    texts = [None, "", "a@b.co", "a@b.co", repetitive_text, "a@b.co " * 20_000]
    docs = table(
        [(None, text, "old") for text in texts], "doc_id int, text string, spans string"
    )
    counts = [
        len(row["spans"]) for row in collect_records(find_personal_data(docs, model))
    ]
    assert counts == [0, 0, 1, 1, 1, 20_000]


def test_empty_tables(spark, table, model):
    assert not collect_records(find_personal_data(table([]), model))
    untrained_model = train_personal_data_model(
        generate_personal_data_examples(spark, 0)
    )
    [row] = collect_records(
        find_personal_data(table([(1, "a@b.co (202) 555-0143")]), untrained_model)
    )
    assert row["spans"] == row["rule_spans"] != []
