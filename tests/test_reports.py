"""Tests for the three reports against hand-calculated results on a synthetic ledger."""

from collections import Counter
from dataclasses import replace

import pytest

from holdback import DEFAULTS, Ledger, Merge, PayablesCompany
from holdback.errors import InputError
from holdback.plans.detail import detail_all_periods, withholding_detail
from holdback.plans.payables import payables_detail
from holdback.plans.summary import company_summary
from holdback.schemas import OPTIONAL_COLUMNS
from holdback.sources.rules import standard_rules
from tests.compare import collect_records, rows
from tests.ledgers import FEES, GOODS, MASTER_TABLES, RETURNED, make_movement

NEAR_MISS = "251905050004"
OUT_OF_RANGE = "251910050001"
PARENT = "251910"
FILER_TAX_ID = "900000001"

# company, chart, account, party, period, movements, opening, closing
LEDGER_ENTRIES = [
    (101, 14, FEES, 1, 202501, [-600, -400], -500, -1500),
    (101, 14, FEES, 1, 202412, [-500], 0, -500),
    (101, 14, GOODS, 2, 202501, [-1000], 0, -1000),
    (101, 14, NEAR_MISS, 1, 202501, [-5], None, None),
    (101, 14, OUT_OF_RANGE, 99, 202501, [-40], 0, -40),
    (102, 14, RETURNED, 3, 202501, [300], 0, 300),
    (102, 15, FEES, 4, 202501, [-100], 0, -3800),
    (103, 14, FEES, 1, 202501, [700], -700, 0),
    (103, 14, FEES, 2, 202501, [-50], None, None),
    (103, 14, RETURNED, 2, 202501, [50], None, None),
    (104, 14, FEES, 5, 202501, [-100], -10, -110),
    (104, 14, FEES, 6, 202501, [-100], -10, -110),
    (105, 14, FEES, 1, 202501, [-20], 0, -20),
    (105, 14, GOODS, 3, 202501, [], -2000, -2000),
    (105, 14, PARENT, 1, 202501, [-1000], 0, -1000),
    (106, 14, FEES, 1, 202501, [-30], 0, -30),
    (109, 14, FEES, 1, 202501, [-9000], 0, -9000),
    (110, 14, FEES, 1, 202501, [-5000], 0, -5000),
    (124, 14, FEES, 1, 202501, [1500], 0, 1500),
]
SETTINGS = replace(DEFAULTS, detail_company_range=(101, 123))


@pytest.fixture(scope="module")
def ledger(spark, make_ledger):
    postings = [(*entry[:5], amount) for entry in LEDGER_ENTRIES for amount in entry[5]]
    location = make_ledger(
        movements=[
            (movement_id, *posting) for movement_id, posting in enumerate(postings)
        ],
        balances=[
            (*entry[:5], *entry[6:]) for entry in LEDGER_ENTRIES if entry[6] is not None
        ],
        companies=[
            *(
                (101 + n, f"TRUST {letter}", FILER_TAX_ID)
                for n, letter in enumerate("ABCD")
            ),
            (105, "TRUST HEAD", FILER_TAX_ID),
            (106, "TRUST POOLED ONE", FILER_TAX_ID),
            (109, "TRUST OTHER FILER", "900000002"),
            (110, "TRUST PAYABLES", FILER_TAX_ID),
            (124, "TRUST FAR", FILER_TAX_ID),
        ],
        parties=[
            (1, "801", "ALFA", "J"),
            (2, "802", "BETA", "N"),
            (3, "803", "GAMMA", "F"),
            (4, "804", "DELTA", "P"),
            (5, "805", "TWIN", "J"),
            (6, "805", "TWIN", "J"),
            (7, "802", "BETA LATER", "F"),
        ],
        accounts=[
            (FEES, 14, "HONORARIOS 10%"),
            (FEES, 15, "COMPRAS 2.5%"),
            (GOODS, 14, "COMPRAS 3.5%"),
            (RETURNED, 14, "RETENCIONES PRACTICADAS EN EXCESO O INDEBIDAS"),
            (NEAR_MISS, 14, "SERVICIOS 4%"),
            (OUT_OF_RANGE, 14, "SERVICIOS 4 %"),
            (PARENT, 14, "HONORARIOS 10%"),
        ],
        payables=[
            (801.0, "ALFA", -60.0, float(FEES)),
            (801.9, "ALFA", -40.0, float(FEES)),
            (802.0, "BETA", 35.0, float(GOODS)),
            (804.0, "DELTA", 10.0, float(RETURNED)),
            (None, "NO ID", 5.0, float(FEES)),
            (803.0, None, 9.0, float(FEES)),
            (803.0, "GAMMA", None, float(FEES)),
            *((805.0, "TWIN", amount, float(FEES)) for amount in (0.1, 0.2, -0.3)),
            (801.0, "ALFA", 7.0, None),
            (801.0, "ALFA", 7.0, float(NEAR_MISS)),
        ],
    )
    return Ledger(spark, location, tax_rules=standard_rules(spark))


def count_rows_as_text(df, columns: str) -> Counter:
    selected_rows = rows(df, *columns.split()).elements()
    return Counter(
        ",".join("" if value is None else str(value) for value in row)
        for row in selected_rows
    )


def test_summary_rounds_half_even_after_dropping_exact_zeros(spark, ledger):
    assert rows(company_summary(spark, ledger, SETTINGS)) == Counter(
        [
            (101, "TRUST A", FILER_TAX_ID, "2519", -2000),
            (102, "TRUST B", FILER_TAX_ID, "2519", -4000),
            (104, "TRUST D", FILER_TAX_ID, "2519", 0),
            (105, "TRUST HEAD", FILER_TAX_ID, "2519", -3000),
            (110, "TRUST PAYABLES", FILER_TAX_ID, "2519", -5000),
            (124, "TRUST FAR", FILER_TAX_ID, "2519", 2000),
        ]
    )


def test_detail_nets_opening_balances_keeps_nulls_and_merges_without_reaggregating(
    spark, ledger
):
    columns = "company_id company_name party_tax_id opening balance base withheld concept_by_type"
    refund_concept = "RETENCIONES PRACTICADAS EN EXCESO O INDEBIDAS"
    assert count_rows_as_text(
        withholding_detail(spark, ledger, SETTINGS), columns
    ) == Counter(
        [
            "101,TRUST A,801,-500.00,-1500.00,15000.00,1500.00,RF HONORARIOS JURIDICA",
            "101,TRUST A,802,0.00,-1000.00,28571.43,1000.00,RF COMPRAS NATURAL",
            "101,TRUST A,,0.00,-40.00,1000.00,40.00,",
            f"102,TRUST B,803,0.00,300.00,0.00,-300.00,{refund_concept} POR DETERMINAR",
            "102,TRUST B,804,0.00,-100.00,4000.00,100.00,",
            "103,TRUST C,802,,,,,RF HONORARIOS NATURAL",
            f"103,TRUST C,802,,,0.00,,{refund_concept} NATURAL",
            "104,TRUST D,805,-10.00,-210.00,2100.00,210.00,RF HONORARIOS JURIDICA",
            "105,TRUST MERGED,801,0.00,-20.00,200.00,20.00,RF HONORARIOS JURIDICA",
            "105,TRUST MERGED,801,0.00,-30.00,300.00,30.00,RF HONORARIOS JURIDICA",
        ]
    )


def test_payables_preserve_sign_and_offsetting_amounts_cancel_exactly(spark, ledger):
    columns = "account party_tax_id party_name party_type amount base withheld"
    assert count_rows_as_text(payables_detail(spark, ledger), columns) == Counter(
        [
            f"{FEES},801,ALFA,J,-100.00,-1000.00,-100.00",
            f"{GOODS},802,BETA,F,35.00,1000.00,35.00",
            f"{RETURNED},804,DELTA,J,10.00,0.00,-10.00",
            f"{FEES},0,NO ID,,5.00,50.00,5.00",
        ]
    )


def test_settings_control_period_filer_exclusions_and_merges(spark, ledger):
    december_settings = replace(
        DEFAULTS, period=202412, merges=(Merge(" A$", 7, "SEVEN"),)
    )
    detail_df = withholding_detail(spark, ledger, december_settings)
    assert count_rows_as_text(detail_df, "company_id company_name withheld") == Counter(
        ["7,SEVEN,500.00"]
    )

    filer_settings = replace(DEFAULTS, filer_tax_id="900000002", summary_excluded=())
    assert rows(
        company_summary(spark, ledger, filer_settings), "company_id"
    ) == Counter([(109,)])

    payables_settings = replace(
        DEFAULTS, payables_company=PayablesCompany(8, "EIGHT", 15), period=202502
    )
    assert set(
        rows(
            payables_detail(spark, ledger, payables_settings),
            "company_id",
            "period",
            "concept",
        )
    ) == {(8, 202502, "RF COMPRAS")}


def test_multi_period_detail_includes_opening_balance_per_period(spark, ledger):
    fees_df = detail_all_periods(spark, ledger).where(
        f"company_id = 101 AND account = '{FEES}'"
    )
    assert count_rows_as_text(fees_df, "period withheld") == Counter(
        ["202412,500.00", "202501,1500.00"]
    )


def test_duplicate_balance_row_doubles_movements_but_not_opening_balance(
    spark, make_ledger
):
    balance_row = (101, 14, FEES, 1, 202501, -1, -11)
    location = make_ledger(
        **MASTER_TABLES,
        movements=[make_movement(1, -10)],
        balances=[balance_row, balance_row],
    )
    assert [
        row["balance"] for row in collect_records(withholding_detail(spark, location))
    ] == [-21]


def test_standard_rules_are_complete(spark):
    rules = collect_records(standard_rules(spark))
    assert len({rule["description"] for rule in rules}) == len(rules) == 24
    assert len({rule["concept"] for rule in rules}) == 11
    assert [(rule["rate"], rule["rule_no"]) for rule in rules if rule["sign"] < 0] == [
        (0, 19)
    ]


def test_reports_do_not_require_optional_columns(spark, ledger, tmp_path):
    for name in (
        "movements",
        "balances",
        "companies",
        "parties",
        "accounts",
        "payables",
    ):
        getattr(ledger, name).drop(*OPTIONAL_COLUMNS).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    minimal_ledger = Ledger(spark, str(tmp_path), tax_rules=ledger.tax_rules)
    for report in (company_summary, withholding_detail, payables_detail):
        assert rows(report(spark, minimal_ledger)) == rows(report(spark, ledger))


def test_error_names_missing_table_or_column(spark, tangled, tmp_path):
    with pytest.raises(InputError, match="table balances is missing"):
        company_summary(spark, str(tmp_path))
    Ledger(spark, tangled).balances.drop("closing").write.parquet(
        f"{tmp_path}/balances.parquet"
    )
    with pytest.raises(InputError, match="lacks the columns closing"):
        company_summary(spark, str(tmp_path))
