"""Builders for small source datasets used in tests. All names, keys and amounts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.functions.money import MONEY_TYPE
from starmart.sources.schemas import INGESTION_COLUMNS, MEASURES, SOURCE_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(19, 4),
}
UNEXTRACTED_COLUMNS = {
    "DueDateKey": "bigint",
    "ShipDateKey": "bigint",
    **INGESTION_COLUMNS,
}


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Columns missing from a row are null."""
    rows = list(rows)
    columns = {
        **SOURCE_TABLES[table_name],
        **(UNEXTRACTED_COLUMNS if table_name.endswith("_sales") else {}),
    }

    def build_array(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if dtype == MONEY_TYPE:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, ARROW_TYPES[dtype])

    return pa.table({name: build_array(name, dtype) for name, dtype in columns.items()})


def deliver(folder: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add one file to a source table, so a running stream never reads a partial file."""
    table_dir = Path(folder, f"src_{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(build_arrow_table(table_name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_sources(folder: Path | str, files: int = 1, **tables: list[Mapping]) -> str:
    """Write all source tables. Omitted tables are empty; each sales table is split into `files` part files."""
    for table_name in SOURCE_TABLES:
        rows = tables.get(table_name, [])
        num_parts = files if table_name.endswith("_sales") else 1
        for part in range(num_parts):
            deliver(folder, table_name, rows[part::num_parts])
    return str(folder)


def line(order_number: str = "A", line_number: int = 1, **columns) -> dict:
    """Build a valid order line for either channel, with `columns` overriding the defaults."""
    return {
        "SalesOrderNumber": order_number,
        "SalesOrderLineNumber": line_number,
        "ProductKey": 1,
        "OrderDateKey": 20130115,
        "CustomerKey": 1,
        "ResellerKey": 1,
        "EmployeeKey": 1,
        "SalesTerritoryKey": 1,
        **dict.fromkeys(MEASURES, 0),
        "OrderQuantity": 1,
        "SalesAmount": 100,
        "TotalProductCost": 60,
        "RevisionNumber": 1,
        "LoadedAt": datetime(2013, 1, 15, 12),
        **columns,
    }


def date_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def generate_dirty_tables(seed: int = 7, lines: int = 700) -> dict[str, list[dict]]:
    """Generate source tables with nulls, orphaned and skewed keys, ties, duplicates, revisions and invalid dates."""
    rng = random.Random(seed)
    labels = [
        "Alpha",
        "alpha",
        " Alpha ",
        "",
        "Ünï 'q' \"d\"\n",
        "\t\xa0Beta\N{IDEOGRAPHIC SPACE}",
        "Current",
    ]
    samples_by_type = {
        "bigint": [1, 2, 3, 4, 5, 99],
        "int": [0, 1, 2, 3, 4, 12],
        "double": [0.0, 0.25, 7.5, float("nan")],
        "string": labels,
        "date": [date(1950, 2, 28), date(2012, 2, 29)],
        "timestamp_ntz": [
            datetime(year, month, 10, 2, 30)
            for year in (2011, 2013, 2014)
            for month in (3, 11)
        ],
        MONEY_TYPE: [-5, 0, 12.5, 29999.9999, 30000, 60000, 100000],
    }

    def generate_dimension(table_name: str, keys: Iterable[int]) -> list[dict]:
        key_column, *attribute_columns = SOURCE_TABLES[table_name]
        return [
            {
                key_column: key,
                **{
                    name: rng.choice(
                        [*samples_by_type[SOURCE_TABLES[table_name][name]], None]
                    )
                    for name in attribute_columns
                },
            }
            for key in keys
        ]

    row_counts = {
        "product": 40,
        "subcategory": 5,
        "category": 4,
        "customer": 60,
        "reseller": 25,
        "geography": 5,
    }
    tables = {
        table_name: generate_dimension(table_name, range(1, count + 1))
        for table_name, count in row_counts.items()
    }
    tables["territory"] = generate_dimension("territory", range(1, 5))
    tables["promotion"] = generate_dimension("promotion", range(1, 16))

    days = [date(2009, 11, 1) + timedelta(days=11 * n) for n in range(175)]
    tables["date"] = generate_dimension("date", map(date_key, days[::2]))
    for row in tables["date"]:
        row["CalendarYear"] = rng.choice([row["DateKey"] // 10000] * 9 + [None])
    tables["sales_target"] = [
        {
            "TargetKey": key,
            "Channel": rng.choice(
                ["Internet", "Reseller", "Reseller", "reseller", None]
            ),
            "EmployeeKey": rng.choice([1, 2, 7, None]),
            "CalendarYear": rng.choice([2011, 2012, 2013, 2016, None]),
            "MonthNumberOfYear": rng.choice([*range(14), None]),
            "TargetAmount": rng.choice([-10, 0, 100, 250.5, 900, None]),
        }
        for key in range(300)
    ]
    for table_name in ("internet_sales", "reseller_sales"):
        tables[table_name] = _generate_dirty_lines(rng, days, lines)
    return tables


def _generate_dirty_lines(
    rng: random.Random, days: list[date], min_rows: int
) -> list[dict]:
    edge_date_keys = [
        None,
        0,
        -1,
        -2013011,
        2013011,
        20130230,
        20131301,
        20130100,
        19000101,
        19000229,
        20120229,
        99999999,
    ]
    edge_date_keys += [99991231, 15821010, 2**40]

    def generate_key(max_key: int) -> int | None:
        return rng.choice(
            [1, 1, 1, None, 2**40, *(rng.randint(-1, max_key) for _ in range(7))]
        )

    def generate_revision(
        order_number: str, line_number: int, revision: int, day: date
    ) -> dict:
        ordered_at = datetime.combine(day, datetime.min.time()) + timedelta(
            hours=rng.choice([0, 2.5, 23.99])
        )
        amounts = [None, 0, 0, 0.005, 10, 10, 10, 25.125, 40, 100, 100, 300, -40]
        return line(
            order_number,
            line_number,
            **{
                measure: rng.choice(amounts)
                for measure in MEASURES
                if measure != "OrderQuantity"
            },
            OrderQuantity=rng.choice([None, -1, 0, 1, 1, 2, 3, 12]),
            ProductKey=generate_key(36),
            CustomerKey=generate_key(55),
            ResellerKey=generate_key(22),
            EmployeeKey=generate_key(3),
            SalesTerritoryKey=generate_key(4),
            OrderDateKey=(
                rng.choice(edge_date_keys) if rng.random() < 0.1 else date_key(day)
            ),
            OrderDate=rng.choice(
                [ordered_at, ordered_at, None, datetime(2013, 3, 10, 2, 30, 0, 123456)]
            ),
            ShipDate=rng.choice(
                [
                    None,
                    *(
                        ordered_at + timedelta(days=lead_days)
                        for lead_days in (-2, 0, 1, 1, 3, 9)
                    ),
                ]
            ),
            RevisionNumber=revision,
            LoadedAt=ordered_at
            + timedelta(days=rng.choice([-40, 0, 0, 0, 0, 7, 8, 45, 400])),
        )

    rows, line_counts = [], {}
    while len(rows) < min_rows:
        order_number = rng.choice(
            [
                "HOT",
                "hot",
                "HOT ",
                "",
                *(f"SO{rng.randint(1, min_rows // 4)}" for _ in range(12)),
            ]
        )
        day = rng.choice(days)
        for _ in range(rng.randint(1, 4)):
            line_counts[order_number] = line_counts.get(order_number, 0) + 1
            for revision in range(1, rng.choice([2] * 8 + [3, 4])):
                row = generate_revision(
                    order_number,
                    line_counts[order_number],
                    revision,
                    day + timedelta(days=33 * (revision - 1)),
                )
                redelivered = {
                    **row,
                    "LoadedAt": row["LoadedAt"] + timedelta(days=20, microseconds=1),
                }
                rows += rng.choice(
                    [[row]] * 12
                    + [
                        [row] * 3,
                        [row, redelivered],
                        [row, {**redelivered, "SalesAmount": None}],
                    ]
                )
    rng.shuffle(rows)
    return rows
