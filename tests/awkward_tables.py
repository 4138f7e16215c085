"""Small edge-case tables with many ties, nulls, near-identical names and boundary values.

All data is synthetic. Values are sampled from short lists so that collisions are frequent.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tidemark.jobs.dataset import COPY_WATERMARK, LAST_DAY, SCHEMAS, SNAPSHOT_TIME

COPY_WATERMARK_TIME = datetime.fromisoformat(COPY_WATERMARK)
ONE_MICROSECOND = timedelta(microseconds=1)

# The last timestamp falls in a DST gap in America/New_York, the test session's time zone.
TIMESTAMPS = [
    None,
    COPY_WATERMARK_TIME,
    COPY_WATERMARK_TIME - ONE_MICROSECOND,
    COPY_WATERMARK_TIME + ONE_MICROSECOND,
    COPY_WATERMARK_TIME - timedelta(days=1),
    LAST_DAY,
    LAST_DAY - ONE_MICROSECOND,
]
TIMESTAMPS += [
    COPY_WATERMARK_TIME - timedelta(days=1) - ONE_MICROSECOND,
    datetime(1969, 12, 31, 23),
    datetime(2025, 3, 9, 2, 30),
]
TEXTS = [None, "", " ", "open", "Open", "open ", "é\n'\"倉📦", "x" * 2500]
AMOUNTS = [None, Decimal("0.00"), Decimal("-0.01"), Decimal("9999999999.99")]
WATERMARKS = [None, "", "9600", "-7", "+7", "7\n", "2025-02-30 00:00:00", "2025-02-28"]
WATERMARKS += ["2025-02-28 24:00:00", "2025-02-28 22:00:00"]
WATERMARKS += ["2025-02-28 22:00:00.1234567", "2999-01-01 00:00:00.5"]
COLUMN_NAMES = [
    "id",
    "ID",
    "Updated_At",
    "updated_at",
    " id",
    "created_at",
    "a",
    "Z",
    "geo.lat",
]
COLUMN_NAMES += ["ÁREA", "área", "_ETL_SYNCED_AT"]
TYPE_NAMES = [
    "bigint",
    "smallint",
    "numeric",
    "Numeric",
    "timestamp with time zone",
    "jsonb",
]
TABLE_NAMES = ["c", "b_c", "C", "Audit_Trail", "ledger", "倉.x", "ré📦"]
TABLE_IDS = list(
    product(["hub", "shop", "gone"], ["public", "Public", "a", "a_b"], TABLE_NAMES)
)
IDS = [-(2**63), -65, -64, -1, *range(130), 2**40, 2**63 - 1]


def write_empty_tables(template_dir: Path, output_dir: Path) -> str:
    """Write an empty copy of each table, except `sync_sources`, which keeps its rows."""
    for name in [*SCHEMAS, "products", "lineitem", "nation"]:
        table = pq.read_table(template_dir / f"{name}.parquet")
        pq.write_table(
            table if name == "sync_sources" else table[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(template_dir: Path, output_dir: Path, seed: int = 7) -> str:
    """Write edge-case tables, taking schemas and rows for readable sources from `template_dir`."""
    rng = random.Random(seed)
    rows_by_table = (
        _generate_billing_rows(rng)
        | _generate_catalog_rows(rng)
        | _generate_ledger_rows(rng)
    )
    for name, rows in rows_by_table.items():
        template = pq.read_table(template_dir / f"{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(template.column_names, r)) for r in rows], template.schema
        )
        if "source_alias" in template.column_names:
            readable_source_rows = template.filter(
                pc.field("source_alias").isin(["billing", "depot", "attic"])
            )
            table = pa.concat_tables([readable_source_rows, table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_billing_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_invoice(key: int, timestamps=TIMESTAMPS) -> tuple:
        day = choice([None, date(2025, 1, 1), date(2025, 1, 2)])
        return (
            key,
            "n",
            choice(TEXTS[:5]),
            choice(AMOUNTS),
            day,
            choice(TEXTS),
            choice(timestamps),
            choice(TEXTS),
        )

    invoices = {key: make_invoice(key) for key in rng.sample(IDS, 110)}
    source_metadata = ("billing", "public", "invoices")
    synced_invoices = []
    for key in rng.sample(IDS, 100):
        row = choice([invoices.get(key) or make_invoice(key), make_invoice(key)])
        synced_invoices.append(
            (*row, choice([COPY_WATERMARK_TIME, SNAPSHOT_TIME]), *source_metadata)
        )
    extracts = []
    for hours, max_offset in enumerate([2, 1, 2, 5, 0, 6]):
        timestamps = [
            None,
            COPY_WATERMARK_TIME - ONE_MICROSECOND,
            *(
                COPY_WATERMARK_TIME + ONE_MICROSECOND * offset
                for offset in range(max_offset + 1)
            ),
        ]
        extracted_at = LAST_DAY + timedelta(hours=hours)
        extracts += [
            (*make_invoice(key, timestamps), extracted_at)
            for key in rng.sample(IDS, 40)
        ]
    extracts += rng.sample(extracts, 60)
    rng.shuffle(extracts)

    counts = [None, -1, 0, 1, 2]
    invoice_lines = [
        (
            2**60 + 3 * key,
            choice([None, 1, 1, 999, choice(IDS), choice(IDS)]),
            choice(counts),
            choice(TEXTS),
        )
        + (
            choice(counts),
            choice(AMOUNTS),
            choice(TIMESTAMPS[: 5 if key < 200 else None]),
        )
        for key in range(400)
    ]
    pack_sizes = [
        None,
        "",
        " 24 ",
        "+3",
        "-0",
        "007",
        "1.0",
        "1e3",
        "\t5",
        "5\n",
        "٣",
        "2147483648",
    ]
    pack_sizes += ["-2147483648", "0" * 30 + "1", "9" * 30]
    products = [
        (
            key,
            choice(TEXTS),
            choice(TEXTS),
            choice(AMOUNTS[:3]),
            choice([None, -32768]),
            0.1,
            0.1,
        )
        + (
            choice([None, True, False]),
            choice([None, b"", b"\0"]),
            choice([None, [], [None, 'a"\n']]),
        )
        + (choice([None, {}, {"width_mm": 1}]), pack_size)
        for key, pack_size in enumerate(pack_sizes * 3, start=75)
    ]
    line_items = [
        (
            key // 3,
            key % 7,
            choice([None, 1]),
            key % 3,
            1.0,
            key % 11 * 1.0,
            0.0,
            choice([0.0, -0.0]),
        )
        + (choice(["a", "A", "a "]), "F", choice(TIMESTAMPS))
        for key in range(60)
    ]
    return {
        "invoices": list(invoices.values()),
        "synced_invoices": synced_invoices,
        "invoice_extracts": extracts,
        "invoice_lines": invoice_lines,
        "products": products,
        "lineitem": line_items,
        "nation": [(1, None, None), (1, None, None)],
    }


def _generate_catalog_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    columns, constraints, key_usage = [], [], []
    constraint_types = [
        "PRIMARY KEY",
        "UNIQUE",
        "UNIQUE",
        "UNIQUE",
        "FOREIGN KEY",
        "FOREIGN KEY",
        "unique",
    ]
    for table in TABLE_IDS:
        column_names = rng.sample(COLUMN_NAMES, rng.randrange(7))
        for name in column_names:
            precision_and_scale = choice([None, 12]), choice([None, 0, 2])
            nullable = choice(["NO", "NO", "YES", "no"])
            data_type = choice(TYPE_NAMES)
            position = rng.randrange(1, 4)
            columns.append(
                (*table, name, data_type, nullable, position, *precision_and_scale)
            )
        for constraint in rng.sample(
            ["k1", "k2", "K3", "k4", "k5"], rng.randrange(2, 6)
        ):
            referenced_table = choice(
                [(None, None), *(choice(TABLE_IDS)[1:] for _ in range(9))]
            )
            constraints.append(
                (*table, constraint, choice(constraint_types), *referenced_table)
            )
            key_columns = rng.sample([*column_names, "A", "z"], rng.randrange(3))
            key_usage += [
                (*table, constraint, name, 9 - index)
                for index, name in enumerate(key_columns)
            ]
    table_types = ["BASE TABLE"] * 8 + ["VIEW", "base table"]
    return {
        "sync_sources": [
            ("hub", ["public", "a", "a_b", "a", None]),
            ("shop", ["Public", None]),
        ],
        "catalog_tables": [
            (*table, choice(table_types)) for table in rng.sample(TABLE_IDS, 78)
        ],
        "catalog_columns": columns,
        "catalog_constraints": constraints,
        "catalog_key_usage": key_usage,
    }


def _generate_ledger_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    modes = ["incremental", "incremental", "full_refresh", "Incremental"]
    row_counts = [None, 0, 0, 5, 70]
    statuses = [None, "OK", "ok", "ok", "error", "error", "error"]
    messages = [
        None,
        "",
        "\nlate",
        "lost 12 of 340\n  in step 1",
        "Lost 7",
        "📦" * 2100,
    ]
    durations = [
        -ONE_MICROSECOND,
        0 * ONE_MICROSECOND,
        timedelta(seconds=2),
        timedelta(minutes=55),
    ]

    def sample_timestamp() -> datetime:
        base_time = choice(
            [LAST_DAY, SNAPSHOT_TIME, datetime(2025, 3, 9, 2), datetime(1970, 1, 1)]
        )
        return (
            base_time
            + timedelta(minutes=10 * rng.randrange(-14, 9))
            + ONE_MICROSECOND * choice([0, 0, 1])
        )

    def sample_cursor_column() -> str | None:
        return choice([None, *COLUMN_NAMES[:6]])

    state = [
        (
            10_000 + row_id,
            *table,
            "old",
            choice(modes),
            sample_cursor_column(),
            choice(WATERMARKS),
            choice([None, sample_timestamp()]),
        )
        + (choice(statuses), choice(messages), choice(row_counts), choice(row_counts))
        for row_id, table in enumerate(rng.sample(TABLE_IDS, 70))
    ]
    runs = []
    tables = [TABLE_IDS[0]] * 20 + rng.sample(TABLE_IDS, 45)
    for row_id in rng.sample(range(10_000, 20_000), 900):
        start = sample_timestamp()
        end = choice([None, *(start + duration for duration in durations)])
        runs.append(
            (
                row_id,
                f"run_{start:%d}_{choice('abc')}",
                *choice(tables),
                "new",
                choice(modes),
                start,
                end,
            )
            + (
                choice(statuses),
                choice(row_counts),
                choice(messages),
                sample_cursor_column(),
                choice(WATERMARKS[:4]),
            )
        )
    return {"sync_state": state, "sync_runs": runs}
