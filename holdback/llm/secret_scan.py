"""Detect credentials in text using only column expressions.

Rules match well-known formats. In addition, every long token is scanned with a sliding window. A
token is flagged as a secret if any window reaches the Shannon entropy typical of random text in its
character class, unless the token or its context is allowlisted.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    concat,
    exists,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
)

from holdback.llm.columns import let, make_struct, text_or_empty, with_struct_fields
from holdback.llm.spans import add_uncovered_spans, to_spans, find_matches, sort_by_key

SECRET_KINDS = ("assign", "access", "hex", "entropy")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_CHUNK_LENGTH = 128


class CharacterClass(NamedTuple):
    """Entropy threshold for tokens that match ``pattern``.

    A token is considered random if any ``window`` consecutive characters have an entropy of at
    least ``bits`` per character.
    """

    pattern: str
    window: int
    bits: float


# Ordered from narrowest to widest class. About 99% of random windows reach their threshold.
CHARACTER_CLASSES = (
    CharacterClass("[0-9a-f]+|[0-9A-F]+", 20, 2.8),
    CharacterClass("[0-9a-z]+|[0-9A-Z]+", 20, 3.35),
    CharacterClass(f"{_TOKEN_CHARACTER}+", 20, 3.65),
)

_CAPITALISED_WORD_PATTERN = "[A-Z][a-z]{2,}+|I[dfns]|O[fnr]|A[st]|By|To"
# Allowlist of high-entropy tokens that are not secrets. Patterns may match anywhere in the token.
ALLOWED_TOKENS = (
    # Numbers and dates.
    r"^[0-9+/_-]++$",
    # Words, camelCase identifiers, slugs and paths, with digits only at the end of each segment.
    rf"^(?:(?:[A-Z]++|[a-z]*+(?:{_CAPITALISED_WORD_PATTERN})*+)[0-9]*+(?:[+/_-]|$))++$",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|xxxxxx|abcdefgh|01234567|12345678",
    # Subresource integrity hashes.
    r"^sha(?:256|384|512)-",
)
# Allowlist for the text immediately before a token: inline images and public keys.
ALLOWED_CONTEXTS = (r";base64,$", r"ssh-(?:rsa|ed25519) $")


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed_tokens: Sequence[str] = ALLOWED_TOKENS,
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS,
) -> DataFrame:
    """Add ``rule_spans`` and ``spans`` (rule plus entropy detections), sorted by start and kind.

    The rules match a value of 6 or more characters assigned to a password, secret, token or API key
    (``assign``; the span includes the name), access key ids (``access``) and 24 or more lowercase
    hex digits (``hex``). The allowlists never suppress rule matches. A high-entropy token adds a
    span (``entropy``) unless another span contains it. Use :func:`holdback.llm.spans.redact` to
    remove the spans from the text.

    Each row's full ``text`` is scanned independently; null is treated as empty and has no spans.
    Existing columns with the same names are overwritten. Empty input returns an empty result.
    """
    text = text_or_empty("text")

    def has_long_value(match: Column) -> Column:
        return length(regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2)) >= 6

    def is_secret(match: Column) -> Column:
        is_allowed_token = _matches_any(match["text"], allowed_tokens)
        is_allowlisted = is_allowed_token | _matches_any(
            match["before"], allowed_contexts
        )
        return ~is_allowlisted & _is_high_entropy(match["text"], char_classes)

    def sort_spans(spans: Column) -> Column:
        kinds = lit(list(SECRET_KINDS))
        return sort_by_key(
            spans, lambda span: [span["start"], array_position(kinds, span["kind"])]
        )

    has_assignment_operator = text.contains("=") | text.contains(":")
    rule_spans = concat(
        to_spans(
            find_matches(text, _ASSIGNMENT_PATTERN, has_assignment_operator),
            "assign",
            has_long_value,
        ),
        to_spans(
            find_matches(text, _ACCESS_KEY_PATTERN, text.contains("AKIA")), "access"
        ),
        to_spans(find_matches(text, _HEX_PATTERN), "hex"),
    )
    min_window = min(char_class.window for char_class in char_classes)
    tokens = find_matches(
        text, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_window},}}"
    )
    entropy_spans = to_spans(tokens, "entropy", is_secret)
    result = let(
        sort_spans(rule_spans),
        lambda spans: make_struct(
            rule_spans=spans,
            spans=sort_spans(add_uncovered_spans(spans, entropy_spans)),
        ),
    )
    return with_struct_fields(docs, result)


def max_window_entropy(token: Column, window_size: int) -> Column:
    """Return the maximum sliding-window entropy of an ASCII token, in bits per character.

    The result is null if the token is shorter than the window. The entropy of a window of size w is
    log2(w) - sum(n log2 n) / w over its character counts n. Each slide changes only two counts, so
    the sum is updated incrementally.
    """
    if not 1 < window_size < 128:
        raise ValueError("a window has from 2 to 127 characters")
    n_log_n = lit([n * math.log2(max(n, 1)) for n in range(window_size + 1)])

    def update_count(state: Column, char_code: Column, delta: int) -> Column:
        # Store the counts as characters of a string, which is much cheaper to update than an array.
        return let(
            F.ascii(substring(state["counts"], char_code, 1)),
            lambda n: make_struct(
                counts=overlay(state["counts"], F.char(n + delta), char_code, lit(1)),
                total=state["total"] - n_log_n[n] + n_log_n[n + delta],
                least=state["least"],
            ),
        )

    def compute_min_total(char_codes: Column) -> Column:
        def close_window(state: Column, index: Column) -> Column:
            updated_state = state.withField(
                "least", least(state["least"], state["total"])
            )
            outgoing_code = char_codes[index - window_size + 1]
            return when(index < window_size - 1, state).otherwise(
                update_count(updated_state, outgoing_code, -1)
            )

        def slide_window(state: Column, index: Column) -> Column:
            return let(
                update_count(state, char_codes[index], 1),
                lambda new_state: close_window(new_state, index),
            )

        initial_state = make_struct(
            counts=lit("\0" * 127), total=lit(0.0), least=lit(None).cast("double")
        )
        return aggregate(
            sequence(lit(0), size(char_codes) - 1), initial_state, slide_window
        )["least"]

    min_total = let(
        transform(split(token, ""), lambda char: F.ascii(char)), compute_min_total
    )
    return math.log2(window_size) - min_total / window_size


def _is_high_entropy(token: Column, char_classes: Sequence[CharacterClass]) -> Column:
    result = lit(False)
    for char_class in reversed(char_classes):
        matches_class = token.rlike(f"^(?:{char_class.pattern})$")
        result = when(
            matches_class, _has_high_entropy_window(token, char_class)
        ).otherwise(result)
    return result


def _has_high_entropy_window(token: Column, char_class: CharacterClass) -> Column:
    """Check the token in overlapping chunks, short-circuiting on the first high-entropy chunk."""

    def is_high_entropy_chunk(chunk: Column) -> Column:
        has_enough_distinct_chars = (
            size(array_distinct(split(chunk, ""))) >= 2**char_class.bits
        )
        return has_enough_distinct_chars & (
            max_window_entropy(chunk, char_class.window) >= char_class.bits
        )

    chunk_pattern = f"(?=(.{{{char_class.window},{_CHUNK_LENGTH + char_class.window - 1}}})).{{1,{_CHUNK_LENGTH}}}"
    return exists(
        regexp_extract_all(token, lit(chunk_pattern), 1), is_high_entropy_chunk
    )


def _matches_any(text: Column, patterns: Sequence[str]) -> Column:
    return text.rlike("|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)")
