"""Column expressions for the tax ids, names and types of third parties."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    create_map,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

# Tax return labels for legal entities, individuals and undetermined parties.
PARTY_CLASSES = {"J": "JURIDICA", "N": "NATURAL", "F": "POR DETERMINAR"}

# Weights for a tax id's modulus-11 check digit, starting from the rightmost digit.
CHECK_WEIGHTS = [3, 7, 13, 17, 19, 23, 29, 37, 41, 43, 47, 53, 59, 67, 71]
_TAX_ID_PATTERN = r"^ *([0-9]{1,15})(?:\.[0-9]+|-([0-9]))? *\z"


def to_integer_string(number: Column) -> Column:
    """Truncate a spreadsheet number to an integer string; null if not finite or over 18 digits."""
    return when(F.abs(number) < 1e18, number.try_cast("long").cast("string"))


def normalize_id(number: Column) -> Column:
    """Convert a spreadsheet tax id or account code to an integer string, defaulting to '0'."""
    return coalesce(to_integer_string(number), lit("0"))


def tax_number(tax_id: Column | str) -> Column:
    """Extract the integer part of a registered tax id, without leading zeros.

    Accepts only digits with an optional fraction, since only those can match a spreadsheet number.
    """
    return _extract_first_group(tax_id, r"^0*([0-9]+)(?:\.[0-9]+)?\z")


def lenient_tax_number(tax_id: Column | str) -> Column:
    """Like :func:`tax_number`, but also ignores surrounding spaces and a check digit ('-7')."""
    return _extract_first_group(tax_id, r"^ *0*([0-9]+)(?:\.[0-9]+|-[0-9])? *\z")


def compute_check_digit(tax_id: Column | str) -> Column:
    """Compute a tax id's check digit; null unless the id is a number of up to 15 digits."""
    digits = reverse(
        split(_extract_first_group(tax_id, _TAX_ID_PATTERN), "").cast("array<int>")
    )
    weighted_digits = transform(
        digits, lambda digit, index: digit * lit(CHECK_WEIGHTS)[index]
    )
    remainder = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 11
    return when(remainder < 2, remainder).otherwise(11 - remainder)


def extract_check_digit(tax_id: Column | str) -> Column:
    """Extract the check digit after a tax id's hyphen; null if there is none."""
    return nullif(regexp_extract(tax_id, _TAX_ID_PATTERN, 2), lit(""))


def _extract_first_group(text: Column | str, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def comparable_name(name: Column | str) -> Column:
    """Uppercase a name and collapse and trim its whitespace; null if the result is empty."""
    return nullif(trim(regexp_replace(upper(name), r"[ \t\r\n]+", " ")), lit(""))


def recode_party_type(party_type: Column) -> Column:
    """Keep J, N and F, map P (another entity type) to J, and map anything else to null."""
    return when(party_type.isin(*PARTY_CLASSES), party_type).when(
        party_type == "P", "J"
    )


def party_class(party_type: Column) -> Column:
    """Map a party type to its tax return label; null for an unrecognized type."""
    class_map = create_map(
        *(lit(text) for pair in PARTY_CLASSES.items() for text in pair)
    )
    return try_element_at(class_map, party_type)


def concept_by_type(concept: Column, party_type: Column) -> Column:
    """Build the tax return line label from the concept and party class; null if either is null."""
    return concat(concept, lit(" "), party_class(party_type))
