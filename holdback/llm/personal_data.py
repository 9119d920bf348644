"""Detect PII (email addresses, IP addresses, card and phone numbers) with column expressions.

Strict rules match the standard formats. High-recall patterns then generate overlapping candidates
for all other formats. Boosted trees score each candidate on its format and context, and candidates
whose calibrated probability meets the threshold for their kind are added.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    coalesce,
    concat,
    exp,
    forall,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
    xxhash64,
)

from holdback.llm.columns import (
    nested_literal,
    let,
    make_struct,
    text_or_empty,
    with_struct_fields,
)
from holdback.llm.spans import add_uncovered_spans, to_spans, find_matches, sort_by_key
from holdback.llm.trees import Tree, fit_boosted_trees, sigmoid, predict_ensemble

PII_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long character runs.
_RULE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_DOMAIN_LABEL = rf"(?:[a-z0-9-]{{1,63}}+{_DOT})"
# Matches an email address with a literal "@" and at least one non-ASCII letter.
_INTERNATIONAL_EMAIL = (
    r"(?<![\p{L}\w.%+-])(?=[\w.%+@-]{0,128}+\p{L})"
    r"[\p{L}\w.%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,4}\p{L}{2,24}"
)
_CANDIDATE_PATTERNS = {
    "email": rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}{_DOMAIN_LABEL}{{1,4}}[a-z]{{2,6}}\b",
    "ip": r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b|\b\d{1,3}(?:\[?\.\]?\d{1,3}){3}\b",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{1,4})?)(?!\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,5}\) ?)?\d{2,5}(?:[ ./-]?\d{2,4}){1,4}(?!\d)",
}

# Keywords preceding a candidate that indicate either its PII kind or a non-PII number.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|from|login|connect",
    "card": "card|visa|amex|mastercard|credit|debit|pay|karte|carte|tarjeta",
    "phone": "phone|tel|tél|call|mobil|cell|fax|dial|reach|whatsapp|móvil|handy",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|issn|doi|version|build|serial|part|ref|ticket|tracking|id|total|price|"
    "pages|years|date|time|timestamp|score|population"
)


class PersonalDataModel(NamedTuple):
    """Boosted trees, Platt scaling coefficients, and a probability threshold per PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def train_personal_data_model(
    examples: DataFrame, min_precision: float = 0.98, max_candidates: int = 20_000
) -> PersonalDataModel:
    """Train on texts with ground-truth ``spans``, e.g. from ``generate_personal_data_examples``.

    Up to ``max_candidates`` candidates are sampled by hash. Two thirds are used to fit the trees.
    The rest are held out to calibrate them and to select, for each kind, the lowest threshold of at
    least 0.5 that reaches ``min_precision``. Null text has no candidates, and null spans are
    treated as empty.
    """

    def label_candidate(candidate: Column) -> Column:
        span = make_struct(
            start=candidate["start"], end=candidate["end"], kind=candidate["kind"]
        )
        is_positive = coalesce(array_contains("spans", span), lit(False))
        return make_struct(
            kind=candidate["kind"],
            features=_extract_features(candidate),
            label=is_positive,
        )

    candidates = transform(_generate_candidates(text_or_empty("text")), label_candidate)
    sample = (
        examples.select(xxhash64("text").alias("draw"), inline(candidates))
        .orderBy("draw", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    if not sample:
        return PersonalDataModel(
            [Tree([], [], [0.0])], 1.0, 0.0, dict.fromkeys(PII_KINDS, 1.0)
        )
    text_hashes, kinds, features, labels = map(np.array, zip(*sample))
    held_out = text_hashes % 3 == 0
    trees = fit_boosted_trees(features[~held_out], labels[~held_out], count=40, depth=4)
    margins = sum(tree.predict(features[held_out]) for tree in trees)
    slope, intercept = _fit_platt_scaling(margins, labels[held_out])
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probs[kinds[held_out] == kind],
            labels[held_out & (kinds == kind)],
            min_precision,
        )
        for kind in PII_KINDS
    }
    return PersonalDataModel(trees, slope, intercept, thresholds)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add ``rule_spans`` and ``spans`` (rule plus model detections), sorted by kind and start.

    The rules match standard email addresses, IPv4 addresses with octets up to 255, 16 to 19 digits
    that pass the Luhn check, and 8 to 15 digits after a plus sign. Rule spans are always retained.
    An accepted candidate adds a span unless another span contains it. For identical ranges, the
    highest probability wins, with ties broken by kind name. Use :func:`holdback.llm.spans.redact`
    to remove the spans from the text.

    Each row's full ``text`` is scanned independently; null is treated as empty and has no spans.
    Existing columns with the same names are overwritten. Empty input returns an empty result.
    """
    text = text_or_empty("text")
    thresholds = nested_literal(dict(model.thresholds), "map<string, double>")

    def score_candidate(candidate: Column) -> Column:
        log_odds = (
            model.slope * predict_ensemble(model.trees, _extract_features(candidate))
            + model.intercept
        )
        span = make_struct(
            start=candidate["start"], end=candidate["end"], kind=candidate["kind"]
        )
        return make_struct(chance=1 / (1 + exp(-log_odds)), span=span)

    def sort_spans(spans: Column) -> Column:
        return sort_by_key(
            spans, lambda span: [_encode_kind(span["kind"]), span["start"]]
        )

    scored = transform(_generate_candidates(text), score_candidate)
    accepted = F.filter(
        scored,
        lambda candidate: candidate["chance"] >= thresholds[candidate["span"]["kind"]],
    )
    model_spans = sort_by_key(accepted, lambda candidate: [-candidate["chance"]])[
        "span"
    ]
    result = let(
        _find_rule_spans(text),
        lambda spans: make_struct(
            rule_spans=spans, spans=sort_spans(add_uncovered_spans(spans, model_spans))
        ),
    )
    return with_struct_fields(docs, result)


def _find_rule_spans(text: Column) -> Column:
    def has_valid_octets(match: Column) -> Column:
        return forall(
            split(match["text"], r"\."), lambda octet: octet.try_cast("int") <= 255
        )

    def is_card(match: Column) -> Column:
        return length(_extract_digits(match["text"])).between(16, 19) & _passes_luhn(
            match["text"]
        )

    def is_phone(match: Column) -> Column:
        return length(_extract_digits(match["text"])).between(8, 15)

    return let(
        text.rlike("[0-9]"),
        lambda has_digit: concat(
            to_spans(
                find_matches(text, _RULE_PATTERNS["email"], text.contains("@")), "email"
            ),
            to_spans(
                find_matches(text, _RULE_PATTERNS["ip"], has_digit),
                "ip",
                has_valid_octets,
            ),
            to_spans(
                find_matches(text, _RULE_PATTERNS["card"], has_digit), "card", is_card
            ),
            to_spans(
                find_matches(text, _RULE_PATTERNS["phone"], text.contains("+")),
                "phone",
                is_phone,
            ),
        ),
    )


def _generate_candidates(text: Column) -> Column:
    def find_candidates(
        kind: str, prefilter: Column, pattern: str | None = None
    ) -> Column:
        matches = find_matches(text, pattern or _CANDIDATE_PATTERNS[kind], prefilter)
        return transform(matches, lambda match: match.withField("kind", lit(kind)))

    return let(
        text.rlike("[0-9]"),
        lambda has_digit: concat(
            find_candidates(
                "email",
                text.rlike(rf"(?i)[ \[({{](?:at|@)[ \])}}] ?{_DOMAIN_LABEL}[a-z]"),
            ),
            find_candidates("email", text.contains("@"), _INTERNATIONAL_EMAIL),
            find_candidates("ip", has_digit | text.contains(":")),
            find_candidates("card", has_digit),
            find_candidates("phone", has_digit),
        ),
    )


def _extract_features(candidate: Column) -> Column:
    text = candidate["text"]
    before = candidate["before"]
    after = candidate["after"]
    context_patterns = nested_literal(
        {kind: rf"(?iu)\b(?:{_CONTEXT_KEYWORDS[kind]})" for kind in PII_KINDS},
        "map<string, string>",
    )
    count_patterns = (r"\d", "[A-Za-z]", r"\d+", r"\.", "-", " ", ":", "/", "@")
    format_patterns = (
        r"^\+",
        r"^\(?0",
        r"^[3-6]",
        r"[\[({]",
        "::",
        r"\d{7}",
        r"(?i)\bdot\b",
        r"(?i)\b(?:com|org|net|edu|gov|info|de|fr|es|uk)$",
        r"^[A-Za-z]*[._\d]",
        r"^\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}$",
        r"^(?:19|20)\d\d(?:\D|$)|\D(?:19|20)\d\d$",
        r"^\d{1,3}(?:[ .]\d{3})+$",
    )
    features = (
        _encode_kind(candidate["kind"]),
        length(text),
        _passes_luhn(text),
        *(regexp_count(text, lit(pattern)) for pattern in count_patterns),
        *(text.rlike(pattern) for pattern in format_patterns),
        regexp_like(before, context_patterns[candidate["kind"]]),
        before.rlike(rf"(?i)\b(?:{_NON_PII_KEYWORDS})\b"),
        before.rlike(r"[$€£#] ?$|[\w/=][.-]?$"),
        after.rlike(r"(?i)^[.-]?\w|^ ?(?:[%€]|(?:eur|usd|km|kg|bytes|people)\b)"),
        before.rlike(r"\d\)? ?$") | after.rlike(r"^ \d"),
    )
    return array(*(feature.cast("double") for feature in features))


def _encode_kind(kind: Column) -> Column:
    return array_position(lit(list(PII_KINDS)), kind)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def _passes_luhn(text: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        return when(index_from_right % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    digits = reverse(regexp_extract_all(text, lit("[0-9]"), 0).cast("array<int>"))
    return (
        aggregate(transform(digits, weight_digit), lit(0), lambda acc, x: acc + x) % 10
        == 0
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins. Label smoothing keeps the solution finite."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(0.5, 1, 0.01):
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return float(threshold)
    return 1.0
