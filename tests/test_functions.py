from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, explode, lit

from holdback.functions.accounts import account_number
from holdback.functions.money import round_to_thousand, tax_on, taxable_base, to_money
from holdback.functions.parties import (
    comparable_name,
    lenient_tax_number,
    normalize_id,
    party_class,
    recode_party_type,
    tax_number,
)
from holdback.functions.periods import (
    calendar_months,
    fold_year_end,
    last_day_of_period,
    next_month,
    period_end,
    previous_month,
    utc_date,
)
from holdback.session import session_options

NAN, INFINITY = float("nan"), float("inf")
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)

CASES = {
    to_money: {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e-7: 0,
        1e16: None,
        NAN: None,
        INFINITY: None,
    },
    round_to_thousand: {
        Decimal(2500): 2000,
        Decimal(-3500): -4000,
        Decimal("2500.01"): 3000,
        Decimal(-220): 0,
    },
    normalize_id: {
        801.9: "801",
        -0.5: "0",
        -3.0: "-3",
        1e17: "1" + "0" * 17,
        1e18: "0",
        NAN: "0",
        None: "0",
    },
    account_number: {
        "2519": 2519,
        "2519A": None,
        "2519 ": None,
        "2519\n": None,
        "9" * 30: None,
    },
    tax_number: {
        "0080.5": "80",
        "000": "0",
        " 80": None,
        "80-7": None,
        "80.": None,
        "٨٠": None,
    },
    lenient_tax_number: {
        " 080-7 ": "80",
        "80.0": "80",
        "80-77": None,
        "\t80": None,
        "": None,
    },
    comparable_name: {" año\t\r\n  sa ": "AÑO SA", " \n": None, "straße": "STRASSE"},
    recode_party_type: {"J": "J", "P": "J", "N": "N", "F": "F", "j": None, "N ": None},
    party_class: {"J": "JURIDICA", "N": "NATURAL", "F": "POR DETERMINAR", "P": None},
    fold_year_end: {202413: 202412, 202412: 202412},
    previous_month: {202501: 202412, 202402: 202401},
    next_month: {202412: 202501, 202401: 202402},
    last_day_of_period: {202402: date(2024, 2, 29), 202413: None, -5: None},
    utc_date: {
        datetime(2025, 1, 31, 23, 59, tzinfo=UTC): date(2025, 1, 31),
        BEFORE_1970: date(1969, 12, 31),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function, ansi):
    cases = {None: None, **CASES[function]}
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = spark.range(1).select(
            explode(array(*map(lit, cases))).alias("value")
        )
        results = input_df.select(function(col("value"))).collect()
    assert [row[0] for row in results] == list(cases.values())


@pytest.mark.parametrize("rate", ["0.08", "0.035", "0.0016", "0.001", "0.5", "9.9999"])
def test_base_and_tax_are_exact_and_round_half_even(spark, rate):
    rate, cent = Decimal(rate), Decimal("0.01")
    offset = "if(id % 3 = 0, 9999999999999000, 0)"
    amounts = spark.range(-600, 600).selectExpr(
        f"CAST(id * 0.01 + {offset} AS decimal(18,2)) AS a"
    )
    rate_col = lit(rate).cast("decimal(5,4)")
    results = amounts.select(
        "a", *(f(amounts.a, rate_col) for f in (taxable_base, tax_on))
    )
    for amount, base, tax in results.collect():
        assert (base, tax) == (
            (amount / rate).quantize(cent),
            (amount * rate).quantize(cent),
        )


def test_calendar_skips_period_13():
    assert calendar_months(202411, 202502) == [202411, 202412, 202501, 202502]
    assert period_end(202412) == period_end(202413) == datetime(2025, 1, 1, tzinfo=UTC)
