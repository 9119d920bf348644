"""Builders for small test ledgers. All names, IDs and amounts are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdback.schemas import LEDGER_KEY, TABLE_SCHEMAS
from tests.compare import connect_duckdb
from tests.spreadsheets import make_payables_workbook

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
FEES = "251905050001"
GOODS = "251905050002"
RETURNED = "251905050003"
EXPENSE, BANK = "510505050001", "111005050001"


@cache
def arrow_schema(name: str) -> pa.Schema:
    columns = TABLE_SCHEMAS[name].replace("timestamp", "timestamptz")
    with connect_duckdb() as connection:
        connection.sql(f"CREATE TABLE shape ({columns})")
        return connection.sql("FROM shape").to_arrow_table().schema


def make_arrow_table(name: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Convert rows to an Arrow ledger table. Missing columns are null; decimals may be strings."""
    schema = arrow_schema(name)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]

    def get_column_values(field: pa.Field) -> list:
        values = [row.get(field.name) for row in records]
        if pa.types.is_decimal(field.type):
            return [None if value is None else Decimal(value) for value in values]
        return values

    return pa.table([get_column_values(field) for field in schema], schema=schema)


def write_ledger(ledger_dir: Path, tables: Mapping[str, Sequence]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), ledger_dir / f"{name}.parquet"
        )
    return str(ledger_dir)


def make_movement(
    movement_id: int, amount: object, hours: float = 0, **overrides: object
) -> dict:
    """Build a withholding movement, by default for company 101 and party 1 in its own voucher."""
    return {
        "movement_id": movement_id,
        "company_id": 101,
        "chart_id": 14,
        "account": FEES,
        "party_id": 1,
        "period": 202501,
        "amount": amount,
        "voucher_id": movement_id,
        "posted_at": BASE_TIMESTAMP + timedelta(hours=hours),
        **overrides,
    }


MASTER_TABLES = {
    "companies": [(101, "TRUST A", "900000001"), (102, "TRUST B", "900000001")],
    "parties": [(1, "801", "ALFA", "J"), (2, "802", "BETA", "N")],
    "accounts": [
        (FEES, 14, "FEES 10%"),
        (GOODS, 14, "GOODS 8%"),
        (RETURNED, 14, "RETURNED"),
    ],
    "tax_rules": [
        (1, "FEES 10%", "0.1", 1, "FEES"),
        (2, "GOODS 8%", "0.08", 1, "GOODS"),
        (3, "RETURNED", "0", -1, "RETURNED"),
        (4, "FEES 11%", "0.11", 1, "FEES"),
    ],
}

EDGE_CASE_NAMES = [
    "ALFA",
    " alfa ",
    "ALFA\tSA",
    "Alfa  sa",
    'BETA, "B" & <C>',
    "GAMMA\r\nLINE\nS\r",
    "ÑANDÚ\\",
    "_x0041_ 😀",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate low-cardinality ledger tables with many ties, duplicates, nulls and hot keys."""
    rng = random.Random(seed)

    def skewed_choice(*values: object) -> object:
        """Return the first value half of the time, otherwise a uniformly random one."""
        return values[0] if rng.random() < 0.5 else rng.choice(values)

    def random_timestamp() -> datetime:
        jitter = timedelta(microseconds=skewed_choice(0, -1))
        return BASE_TIMESTAMP + timedelta(hours=24 * rng.randrange(20, 64)) + jitter

    def random_amount() -> str | None:
        return rng.choice(
            ["-500", "-500", "500", "500", "-0.25", "-1000.05", "2500", "0", None]
        )

    def random_ledger_key() -> dict:
        edge_accounts = (
            "251905050004",
            "251905050005",
            "251905059999",
            "251910050001",
            "2519",
        )
        malformed_codes = (
            "25190505",
            "25190505A001",
            "2519050500011",
            " 251905050001",
            "2519\n",
            None,
        )
        edge_periods = (202413, 202502, 202503, -5, None)
        return {
            "company_id": skewed_choice(
                101, 100, 102, 103, 104, 105, 106, 109, 110, 112, 999, None
            ),
            "chart_id": skewed_choice(14, 14, 14, 15, None),
            "account": skewed_choice(
                FEES,
                GOODS,
                RETURNED,
                skewed_choice(*edge_accounts),
                rng.choice(malformed_codes),
            ),
            "party_id": skewed_choice(1, 2, 3, 4, rng.randrange(60), None),
            "period": skewed_choice(
                202501, 202401, 202402, 202407, 202412, *edge_periods
            ),
        }

    def random_party() -> tuple:
        tax_ids = (
            "0801",
            "801.0",
            "801-7",
            " 801 ",
            "802",
            "0",
            "9999999999",
            "X8",
            "8\n",
            None,
        )
        return (
            skewed_choice(str(rng.randrange(800, 830)), *tax_ids),
            skewed_choice(f"NAME {rng.randrange(40)}", *EDGE_CASE_NAMES),
            rng.choice(["J", "J", "N", "N", "F", "P", "j", "N ", None]),
        )

    movements = []
    for i in range(1500):
        row = {
            **random_ledger_key(),
            "amount": random_amount(),
            "memo": skewed_choice("fees", "Goods, paint", "", None),
        }
        if rng.random() < 0.3:
            row["account"] = skewed_choice(EXPENSE, "5", BANK)
        if rng.random() < 0.35:
            row["amount"] = (
                f"-{skewed_choice(rng.randrange(1, 900), 700, 90_000)}.{rng.randrange(99):02}"
            )
        voucher_id = skewed_choice(rng.randrange(900), rng.randrange(900), -1)
        movements.append(
            make_movement(
                i - 9, **row, voucher_id=voucher_id, posted_at=random_timestamp()
            )
        )
    movements = [
        row for row in movements if (row["voucher_id"], row["account"]) != (-1, BANK)
    ]
    movements += rng.sample(movements, 80) + [movements[0]] * 60
    movements += [
        make_movement(n, 600_000, hours=n - 2000, account=EXPENSE) for n in (2001, 2002)
    ]

    balances = [
        {**random_ledger_key(), "opening": random_amount(), "closing": random_amount()}
        for _ in range(500)
    ]
    for period in (202409, 202411, 202412, 202501):
        dormant_key = dict(zip(LEDGER_KEY, (102, 14, GOODS, 77, period)))
        balances.append({**dormant_key, "opening": "-7", "closing": "-7"})
    balances += rng.sample(balances, 40)

    updates = [
        (
            i,
            skewed_choice(1, 2, rng.randrange(70), rng.randrange(70)),
            random_timestamp(),
            skewed_choice("U", "D", "d"),
        )
        + skewed_choice(random_party(), ("801", "ALFA", "J"), (None, None, None))
        for i in range(200)
    ]

    invalid_tax_ids = (float("nan"), float("inf"), 1e18, None)
    payables = [
        (
            skewed_choice(
                801.0,
                801.9,
                802.0,
                0.5,
                -3.0,
                777.0,
                rng.randrange(800, 830),
                *invalid_tax_ids,
            ),
            skewed_choice(*EDGE_CASE_NAMES),
            skewed_choice(
                1.005, -1.005, 0.1, 0.2, -0.3, 2.675, 1e-7, float("nan"), None
            ),
            skewed_choice(
                float(FEES),
                float(GOODS) + 0.5,
                float(RETURNED),
                251905050004,
                2519,
                5,
                None,
            ),
            skewed_choice("FV-1", "fv 1", "FV-2", "ñ-", None),
        )
        for _ in range(400)
    ]

    workbook_a = make_payables_workbook(
        (801, "ALFA", 10.005, int(FEES)), (802, "BETA", "x", int(FEES))
    )
    workbook_b = make_payables_workbook(
        (801, "ALFA", 5, int(FEES)), (None, "NO ID", 1, GOODS), shared=True
    )
    declared_check_digits = [*"0123456789", " 7 ", "07", "N/A", " ", None]
    for table in (movements, balances):
        rng.shuffle(table)
    return {
        "movements": movements,
        "balances": balances,
        "companies": [
            (100, "TRUST OWN", "900000001", 100),
            (101, "TRUST A", "900000001", None),
            (102, "TRUST ESCROW STAGE 2", "900000001", 101),
            (103, "TRUST Pooled STAGE 1", "900000001", 102),
            (104, "TRUST D", None, 999),
            (105, "TRUST HEAD", "900000001", 106),
            (106, "TRUST POOLED I", "900000001", 109),
            (109, "TRUST ESCROW POOLED", "900000002", 105),
            (110, "TRUST PAYABLES", "900000001", 105),
            (112, None, "900000001", 110),
        ],
        "parties": [(3, "803", "TWIN", "F"), (4, "803", "TWIN", "F")]
        + [(party_id, *random_party()) for party_id in (1, 2, *range(5, 55))],
        "accounts": [
            *MASTER_TABLES["accounts"],
            (FEES, 15, "FEES 11%"),
            (GOODS, 15, "SOMETHING ELSE"),
            ("251905050004", 14, "féES 12%"),
            ("251905050005", 14, None),
            *(
                (code, 14, "FEES 10%")
                for code in ("251910050001", "2519", "25190505A001", EXPENSE)
            ),
        ],
        "tax_rules": MASTER_TABLES["tax_rules"],
        "payables": payables,
        "inbox_files": [
            ("b/Movimiento AP 1.xlsx", BASE_TIMESTAMP, workbook_a),
            ("a/Movimiento AP 2.xlsx", BASE_TIMESTAMP + timedelta(days=1), workbook_a),
            ("Z/Movimiento AP 3.xlsx", BASE_TIMESTAMP, workbook_a),
            ("Movimiento AP 4.xlsx", BASE_TIMESTAMP, workbook_b),
            ("Movimiento AP/other.xlsx", BASE_TIMESTAMP, workbook_b),
            ("~$Movimiento AP 4.xlsx", BASE_TIMESTAMP, b"lock"),
        ],
        "party_updates": updates + rng.sample(updates, 30),
        "party_tax_forms": [
            (
                i,
                skewed_choice(1, rng.randrange(70)),
                random_timestamp(),
                rng.choice(declared_check_digits),
            )
            for i in range(200)
        ]
        * 2,
    }
