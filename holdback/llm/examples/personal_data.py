"""Sentences with synthetic PII, plus hard negatives: numbers and phrases that resemble PII."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from holdback.llm.columns import create_literal_df

# Placeholders: # is any digit, N a digit 2-9, H a hex digit, W a word and L a Luhn check digit.
# Formats that are PII in any context.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W at W dot net",
        "W##[at]W.W.de",
        "W @ W.com",
        "Wé@W.fr",
        "W.W@müW.example",
    ),
    "ip": (
        "2001:db8:HHHH:HHH:HHHH:HH:HHHH:HHHH",
        "2001:db8:HHHH::HHH:HHHH",
        "fe80::HHHH:HHH:HHHH:HHHH",
        "1##[.]N#[.]#[.]1##",
        "N#.1##.N#[.]N#",
    ),
    "card": (
        "4##############L",
        "37############L",
        "4###########L",
        "5### #### #### ###L",
        "4###.####.####.###L",
        "6###-####-####-###L",
        "34## ###### ####L",
    ),
    "phone": (
        "(N##) N##-####",
        "+1 (N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+4# N# #### ####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "(0N#) #######",
        "0N##/######",
    ),
}
# Formats that are PII only when the preceding words indicate it.
_AMBIGUOUS_FORMATS = {
    "email": ("W at W.com", "W.W at W.org"),
    "phone": ("N#########", "N##-####", "N## ### ###", "0N########", "N## N## ####"),
}
# Formats that are never PII.
_DATETIME_FORMATS = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "19##-20##",
    "19##",
    "1#:N#:N#",
)
_AMOUNT_FORMATS = (
    "N###",
    "N####",
    "N#.##",
    "N###.##",
    "N#.######",
    "N# ### ###",
    "N#.###.###",
    "$N#####",
)
_NUMBER_SEQUENCE_FORMATS = (
    "N##-N##",
    "## ## ##",
    "N# N# N# N# N#",
    "N:N:N",
    "1#.##.####",
    "N##.9##.N##.N##",
)
_CODE_FORMATS = (
    "978##########",
    "978-#-###-#####-#",
    "1#########",
    "N###############",
    "AB-N######",
)
_PART_NUMBER_FORMATS = (
    "N###-####",
    "N###-####-####",
    "N####-####",
    "HH:HH:HH:HH:HH:HH",
    "16###########",
)
_PHRASE_FORMATS = ("W at W.W", "W at W.html", "N####### km")
_NON_PII_FORMATS = (
    _DATETIME_FORMATS
    + _AMOUNT_FORMATS
    + _NUMBER_SEQUENCE_FORMATS
    + _CODE_FORMATS
    + _PART_NUMBER_FORMATS
    + _PHRASE_FORMATS
)

_PII_PREFIXES = {
    "email": ("E-mail:", "Write to", "Contact me:", "You can reach me as", "Correo:"),
    "ip": ("IP address", "Failed login from", "The client", "Connected to host"),
    "card": ("Card number:", "Paid by Visa", "My credit card is", "Amex", "Tarjeta"),
    "phone": (
        "Phone:",
        "Call me on",
        "Tel.",
        "My mobile is",
        "Fax",
        "Téléphone :",
        "Please dial",
    ),
}
_NEUTRAL_PREFIXES = (
    "",
    "It was",
    "and then",
    "See also",
    "Das ist",
    "que la",
    "Note:",
    "in the",
)
_NON_PII_PREFIXES = (
    "Order",
    "Invoice",
    "ISBN",
    "Version",
    "Serial",
    "Total:",
    "Tracking id",
    "Date:",
)
_SUFFIXES = ("", ".", ", thanks.", " or ask us", " and so on", "\nNext line", ")")
_WORDS = (
    "ana",
    "smith",
    "mail",
    "example",
    "jo",
    "office",
    "home",
    "look",
    "available",
    "the",
)


def generate_personal_data_examples(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` with its ground-truth PII ``spans``. About half the rows have no PII."""
    rng = Random(seed)
    rows = (_generate_example(rng) for _ in range(count))
    schema = "text string, spans array<struct<start int, end int, kind string>>"
    return create_literal_df(spark, rows, schema)


def _generate_example(rng: Random) -> dict:
    kind = rng.choice([*_UNAMBIGUOUS_FORMATS, "phone"])
    is_pii = rng.random() < 0.5
    if kind in _AMBIGUOUS_FORMATS and rng.random() < 0.3:
        formats = _AMBIGUOUS_FORMATS[kind]
        prefixes = (
            _PII_PREFIXES[kind] if is_pii else _NEUTRAL_PREFIXES + _NON_PII_PREFIXES
        )
    elif is_pii:
        formats = _UNAMBIGUOUS_FORMATS[kind]
        prefixes = _PII_PREFIXES[kind] + _NEUTRAL_PREFIXES
    else:
        formats = _NON_PII_FORMATS
        prefixes = _NEUTRAL_PREFIXES + _NON_PII_PREFIXES
    prefix = f"{rng.choice(prefixes)} ".lstrip()
    value = _fill_template(rng.choice(formats), rng)
    span = {"start": len(prefix), "end": len(prefix + value), "kind": kind}
    return {"text": prefix + value + rng.choice(_SUFFIXES), "spans": [span] * is_pii}


def _fill_template(template: str, rng: Random) -> str:
    choices = {"#": "0123456789", "N": "23456789", "H": "0123456789abcdef", "W": _WORDS}
    value = re.sub("[#NHW]", lambda match: rng.choice(choices[match[0]]), template)
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("L", str(-luhn_sum % 10))
