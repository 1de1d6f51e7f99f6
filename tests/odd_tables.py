"""Small tables that are far dirtier than real ones. Every value is made up for the tests.

Few distinct values make ties, repeats and hot keys common, and every column has nulls.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.schema import EXPORT_COLUMNS, INTEGER_COLUMNS, MONEY_COLUMNS

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MAX_AMOUNT = Decimal("999999999999999.9999")

_STORE_COLUMNS = (
    "order_id customer_id order_type order_date order_city order_shop order_source order_revenue"
    " order_size order_cost order_profit order_packaging_fee order_delivery_fee discount_active"
    " discount_amount address_id payment_source days_since_last_order first_order_active dt"
).split()
_COLUMN_TYPES = {
    "order_id": pa.int64(),
    "dt": pa.date32(),
    **dict.fromkeys(MONEY_COLUMNS, pa.decimal128(19, 4)),
    **dict.fromkeys(INTEGER_COLUMNS, pa.int32()),
}
ORDER_SCHEMA = pa.schema(
    [(name, _COLUMN_TYPES.get(name, pa.string())) for name in _STORE_COLUMNS]
)
LEGACY_COLUMNS = (
    "order_id customer_id order_type order_source order_revenue order_size order_profit"
    " order_packaging_fee discount_active address_id dt"
).split()
STAGED_SCHEMA = pa.schema(
    [
        ("row_id", pa.int64()),
        ("received_at", TIMESTAMP_TYPE),
        *((c, pa.string()) for c in EXPORT_COLUMNS),
    ]
)
FILE_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "landed_at": TIMESTAMP_TYPE,
        "content": pa.string(),
    }
)
CHANGE_SCHEMA = pa.schema(
    [
        ("change_id", pa.int64()),
        ("op", pa.string()),
        ("changed_at", TIMESTAMP_TYPE),
        ("received_at", TIMESTAMP_TYPE),
        *ORDER_SCHEMA,
    ]
)

TRIAL_SCHEMA = pa.schema(
    {
        "trial_id": pa.int64(),
        "customer_id": pa.string(),
        "dt": pa.date32(),
        "offered": pa.int32(),
        **dict.fromkeys(("revenue", "profit", "discount"), pa.decimal128(19, 4)),
    }
)

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_CUSTOMERS = ["guest"] * 9 + [
    "",
    "a",
    "A",
    " a",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f6d2",
]
_STATUSES = (
    ["Delivered"] * 4
    + ["Placed"] * 2
    + ["Returned", "delivered", "Placed ", "Cancelled"]
)
_EDGE_CASE_NUMBERS = (
    *(
        "n/a",
        "NaN",
        "12,50",
        "3 kg",
        "-",
        ".",
        "\u0661\u0662",
        "1_000",
        "0x1F",
        "1d",
        "\x017",
    ),
    *(" 7 ", "\t7", "+7", "007", "-0.9", "12.7", "5.", ".5", "1e2", "1.5E-3"),
    *("0.00005", "-0.00005"),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "999999999999999.99995",
        "99999999999999999",
    ),
)
_EDGE_CASE_DATES = (
    "2024-01-02",
    "2024012",
    "20240230",
    "00000000",
    " 20240102",
    "dt",
    "19700101",
)
_EXPORT_START = datetime(2024, 1, 1, tzinfo=UTC)
# Daylight saving time ends two days later in the test session's time zone.
_FEED_START = datetime(2024, 11, 1, tzinfo=UTC)


def _random_amount(rng: random.Random) -> Decimal:
    if rng.random() < 0.01:
        return rng.choice([MAX_AMOUNT, -MAX_AMOUNT])
    unscaled = rng.choice(
        [0, 0, 1, -1, 100_000, 100_100, rng.randint(-90_000, 900_000)]
    )
    return Decimal(unscaled) / 10_000


def _random_order(rng: random.Random) -> dict:
    day = date(2023, 12, 4) + timedelta(days=rng.randrange(77))
    if rng.random() < 0.03:
        day = date(2022, 12, 26) + timedelta(days=rng.randrange(9))
    date_strings = [f"{day.month}/{day.day}/{day.year}"] * 4 + [
        f"{day:%m/%d/%Y}",
        f"{day:%d/%m/%y}",
        "",
    ]
    order = {
        "order_id": rng.randrange(1, 300),
        "customer_id": rng.choice(_CUSTOMERS + [f"c{rng.randrange(40)}"] * 6),
        "order_type": rng.choice(_STATUSES),
        "order_date": rng.choice(date_strings),
        "order_city": rng.choice(["North", "north", "Old, Town"]),
        "order_shop": rng.choice(["one", "one", "one", "two", ""]),
        "order_source": rng.choice(["Web", "App", "app", ""]),
        "order_size": rng.choice([1, 2, 3, -1, 2**31 - 1]),
        "discount_active": rng.choice([0, 0, 1, -1, 2]),
        "address_id": rng.choice([1, 2, 3, -(2**31), rng.randrange(500)]),
        "payment_source": rng.choice(["Card", "Cash", "failed " * 50]),
        "days_since_last_order": rng.choice([-1, 1, 2, 7]),
        "first_order_active": rng.choice([0, 0, 0, 1, 2]),
        "dt": day,
        **{name: _random_amount(rng) for name in MONEY_COLUMNS},
    }
    return {
        name: None if rng.random() < 0.08 else value for name, value in order.items()
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) if rows else rows
    return rng.sample(rows, len(rows))


def _to_text_record(rng: random.Random, order: dict) -> dict:
    record = {
        name: None if value is None else str(value) for name, value in order.items()
    }
    record["dt"] = rng.choice(
        [order["dt"] and f"{order['dt']:%Y%m%d}"] * 70 + [*_EDGE_CASE_DATES]
    )
    if order["order_id"] is not None:
        record["order_id"] = rng.choice(["{}"] * 6 + ["00{}", "M-{}"]).format(
            order["order_id"]
        )
    for name in MONEY_COLUMNS + INTEGER_COLUMNS:
        if rng.random() < 0.1:
            record[name] = rng.choice(_EDGE_CASE_NUMBERS)
    return record


def _random_csv(rng: random.Random) -> str:
    columns = [
        *EXPORT_COLUMNS,
        *rng.sample(["order_delivery_fee", "order_note"], rng.randrange(3)),
    ]
    columns = rng.sample(columns, len(columns) - rng.choice([0, 0, 1, 3]))
    header = ",".join(
        rng.choice([name, name, name.upper(), f'"{name}"']) for name in columns
    )
    lines = []
    for _ in range(rng.choice([0, 3, 12, 30])):
        record = {
            **_to_text_record(rng, _random_order(rng)),
            "order_note": rng.choice([None, "ring, twice"]),
        }
        fields = [record[name] or "" for name in columns]
        fields = [
            f'"{field}"' if "," in field or rng.random() < 0.05 else field
            for field in fields
        ]
        fields = rng.choice(
            [fields] * 12 + [fields[:5], fields + ["surplus"], [], [" "], [header]]
        )
        lines.append(",".join(fields))
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "", "\ufeff"])
        + newline.join([header, *lines])
        + rng.choice([newline, ""])
    )


def _random_files(rng: random.Random, count: int) -> list[dict]:
    contents = [
        "",
        "\ufeff",
        "\nno,header\n",
        *(_random_csv(rng) for _ in range(count // 2)),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": f"export-{rng.randrange(count)}.csv",
            "landed_at": _FEED_START + timedelta(hours=rng.randrange(8)),
            "content": (
                contents[file_id] if file_id < len(contents) else rng.choice(contents)
            ),
        }
        for file_id in range(count)
    ]


def _random_change(rng: random.Random, change_id: int) -> dict:
    changed_at = _FEED_START + timedelta(minutes=30 * rng.randrange(480))
    delay = timedelta(minutes=rng.choice([0, 1, 30, 360, 361, 4000, -3000]))
    op = rng.choice(["upsert"] * 8 + ["delete", "DELETE"])
    return {
        **(_random_order(rng) if op != "delete" or rng.random() < 0.3 else {}),
        "order_id": rng.choice([7, rng.randrange(250, 330), rng.randrange(250, 330)]),
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "received_at": changed_at + delay,
    }


def _random_trial(rng: random.Random, trial_id: int) -> dict:
    trial = {
        "customer_id": rng.choice(_CUSTOMERS),
        "dt": date(2024, 10, 17)
        + timedelta(weeks=2 * rng.choice([0, 1, rng.randrange(40)])),
        "offered": rng.choice([0, 0, 1, 1, -1]),
        **{
            name: Decimal(rng.randint(-99, 999))
            for name in ("revenue", "profit", "discount")
        },
    }
    return {"trial_id": trial_id} | {
        k: None if rng.random() < 0.08 else v for k, v in trial.items()
    }


def write_edge_case_tables(data_dir: Path, rows: int = 500, seed: int = 1) -> str:
    """Write the six input tables as Parquet, with about `rows` orders in the order history."""
    rng = random.Random(seed)
    history = _shuffle_with_duplicates(rng, [_random_order(rng) for _ in range(rows)])
    legacy = _shuffle_with_duplicates(
        rng, [_random_order(rng) for _ in range(rows // 4)]
    )
    exported = [_random_order(rng) for _ in range(rows // 2)] + history[: rows // 4]
    staged = [
        {
            **_to_text_record(rng, order),
            "row_id": row_id,
            "received_at": _EXPORT_START + timedelta(hours=23 * rng.randrange(30)),
        }
        for row_id, order in enumerate(_shuffle_with_duplicates(rng, exported))
    ]
    changes = _shuffle_with_duplicates(
        rng, [_random_change(rng, i) for i in range(rows * 3 // 4)]
    )
    tables = {
        "order_history": pa.Table.from_pylist(history, ORDER_SCHEMA),
        "legacy_orders": pa.Table.from_pylist(legacy, ORDER_SCHEMA).select(
            LEGACY_COLUMNS
        ),
        "raw_orders": pa.Table.from_pylist(staged, STAGED_SCHEMA),
        "order_files": pa.Table.from_pylist(
            _random_files(rng, rows // 10), FILE_SCHEMA
        ),
        "order_changes": pa.Table.from_pylist(changes, CHANGE_SCHEMA),
        "discount_trials": pa.Table.from_pylist(
            [_random_trial(rng, i) for i in range(rows // 2)], TRIAL_SCHEMA
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
