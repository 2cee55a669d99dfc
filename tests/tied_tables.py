"""Generate small, low-cardinality synthetic tables so that ties, extreme values and boundary cases are common."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from smeltery.plans.clickstream.events import EVENT_TYPES
from smeltery.sources.datasets import SCHEMAS, column_names
from smeltery.sources.events import SHOP_FIELDS
from tests.odd_tables import NON_NULLABLE_COLUMNS

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
MINUTES = (-30, 0, 15, 30, 60, 24 * 60, 7 * 24 * 60, 30 * 24 * 60)
VALUES_BY_TYPE = {
    "bigint": [-(2**63), -1, 0, 1, 2, 3, 2**63 - 1],
    "int": [-1, 0, 1, 2, 3, 100, 101, 2**31 - 1],
    "double": [-1.0, 0.0, 20.0, 20.125, 800.0, 10000.0, 10000.5],
    "string": ["", " ", "a", "A", " a", "a\t", "NA", "a||a", "É", "￮", "\U0001f600"],
    "boolean": [False, True],
    "date": [date(1969, 12, 31), date(2025, 1, 1), date(2025, 1, 2), date(2025, 3, 9)],
    "timestamp": [
        NEW_YEAR + timedelta(minutes=m, microseconds=us)
        for m in MINUTES
        for us in (0, 0, 1, -1)
    ],
}
VALUES_BY_COLUMN = {
    "loaded_at": [
        NEW_YEAR + timedelta(days=days, microseconds=1) for days in (0, 1, 90, 91)
    ],
    "table_version": [2, 3, 7, 8],
    "_commit_version": [0, 9, 10, 29, 30, 49, 75],
    "_change_type": [
        "insert",
        "insert",
        "update_preimage",
        "update_postimage",
        "delete",
    ],
    "event_type": [*EVENT_TYPES, "checkout", "payment", "", "a>b"],
    "status": ["confirmed", "Confirmed"],
    "session_id": ["", "s", "S", "t", "u"],
}
CELLS_BY_TYPE = {
    "bigint": [
        "1",
        " 1 ",
        "2",
        '"2"',
        "-3",
        "9223372036854775807",
        "9223372036854775808",
        "",
        "x",
        "1.0",
    ],
    "int": ["1", "2 ", "-1", "2147483648", "", "two"],
    "double": ["1.5", "2", " -0.25", '"1,5"', "", "NaN"],
    "string": ["a", " a ", '"a,b"', '"a\\"b"', '""', "", "#", "李"],
    "timestamp": [
        "2025-01-01",
        " 2025-01-01 23:59:59",
        "1969-12-31 12:00:00",
        "2025-02-30",
        "2025-01-01T00:00:00",
        "",
    ],
}


def write_tied_tables(
    source_dir: str, target_dir: Path, seed: int = 0, size: int = 200
) -> str:
    """Write about ``size`` rows per table, using the Parquet schemas of the tables in ``source_dir``."""
    rng = random.Random(seed)
    for name, rows in _generate_tables(rng, size).items():
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _generate_tables(chance: random.Random, size: int) -> dict[str, list[dict]]:
    custom_generators = {
        "landing_lines": _generate_landing_lines,
        "topic_messages": _generate_messages,
        "clickstream_log": _generate_captured_lines,
        "drifting_lines": _generate_drifting_lines,
    }
    sizes = {
        "shop_customers": 9,
        "shop_products": 12,
        "customer_snapshots": size // 6,
        "customer_contacts": size // 4,
    }
    tables = {
        name: _rows(chance, name, sizes.get(name, size))
        for name in SCHEMAS
        if name not in custom_generators
    }
    for index, event in enumerate(tables["clickstream_events"]):
        event["event_id"] = str(index)
    feed = tables["patient_feed"]
    feed += [
        {**change, "_change_type": "update_postimage", "age": 7}
        for change in feed[: size // 4]
    ]
    for change in feed:
        change["_commit_timestamp"] = NEW_YEAR + timedelta(
            hours=12 * change["_commit_version"] + chance.randrange(2)
        )
    tables_with_duplicates = {
        name: rows + rows[: len(rows) // 8] for name, rows in tables.items()
    }
    return {
        **tables_with_duplicates,
        **{
            name: generate(chance, size) for name, generate in custom_generators.items()
        },
    }


def _get_column_types(table_name: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[table_name].split(","))


def _rows(chance: random.Random, table_name: str, num_rows: int) -> list[dict]:
    def sample_value(column: str, data_type: str) -> object:
        is_null = (
            column not in NON_NULLABLE_COLUMNS.get(table_name, ())
            and chance.random() < 0.12
        )
        return (
            None
            if is_null
            else chance.choice(
                VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE[data_type]
            )
        )

    return [
        {
            column: sample_value(column, data_type)
            for column, data_type in _get_column_types(table_name).items()
        }
        for _ in range(num_rows)
    ]


def _generate_json_lines(
    chance: random.Random, size: int, fields: tuple[str, ...]
) -> list[str]:
    lines = []
    for row in _rows(chance, "clickstream_events", size):
        row |= {
            "event_id": str(chance.randrange(size)),
            "event_time": row["event_time"].isoformat()[:-6],
        }
        row |= {
            "status": chance.choice(VALUES_BY_COLUMN["status"]),
            "payment_method": chance.choice([None, "pix"]),
        }
        event = {name: row[name] for name in fields}
        if chance.random() < 0.3:
            event[chance.choice([*fields, "extra"])] = chance.choice(
                [None, 7, 2.5, True, "7", [], {"event_id": "x"}]
            )
        line = json.dumps(event, ensure_ascii=chance.random() < 0.5)
        lines.append(
            line
            if chance.random() < 0.9
            else chance.choice(["", line[:-1], f"[{line}]", line + "}", "null"])
        )
    return lines


def _generate_messages(chance: random.Random, size: int) -> list[dict]:
    return [
        {
            "partition_no": chance.randrange(3),
            "msg_offset": offset,
            "enqueued_at": chance.choice(VALUES_BY_TYPE["timestamp"]),
            "msg_key": chance.choice([None, b"", b"s", b"\x7f", b"\x80"]),
            "msg_value": line.encode(),
        }
        for offset, line in enumerate(_generate_json_lines(chance, size, SHOP_FIELDS))
    ]


def _generate_captured_lines(chance: random.Random, size: int) -> list[dict]:
    lines = _generate_json_lines(
        chance, size, column_names(SCHEMAS["clickstream_events"])
    )
    return [
        {"file_name": f"{n % 4}.jsonl", "line_no": n // 4 + 1, "line": line}
        for n, line in enumerate(lines)
    ]


def _generate_landing_lines(chance: random.Random, size: int) -> list[dict]:
    rows = []
    for folder, max_rows in {
        "orders": size // 2,
        "customers": 5,
        "products": 5,
    }.items():
        column_types = _get_column_types(f"shop_{folder}")
        for day in chance.sample([-1, 0, 89, 90, 400], 3):
            lines = [",".join(column_types)]
            for _ in range(chance.randrange(max_rows + 1)):
                cells = [
                    chance.choice(CELLS_BY_TYPE[data_type])
                    for data_type in column_types.values()
                ]
                lines.append(
                    ",".join(
                        chance.choice([cells] * 6 + [cells[:-1], [*cells, ""], []])
                    )
                )
            file_metadata = {
                "file_name": f"{folder}/{day}.csv",
                "folder": folder,
                "landed_at": NEW_YEAR + timedelta(days=day),
            }
            rows += [
                {**file_metadata, "line_no": line_no, "line": line}
                for line_no, line in enumerate(lines, 1)
            ]
    return rows


def _generate_drifting_lines(chance: random.Random, size: int) -> list[dict]:
    extra_columns = dict.fromkeys(
        ["", "Note", " note", "tax.rate", '"a, `b`"', "file_name", "write"], "string"
    )
    column_types = {
        **_get_column_types("shop_orders"),
        "QTY ": "int",
        "client_id": "bigint",
        "ordered_at": "timestamp",
        **extra_columns,
    }
    rows = []
    for file_no in range(6):
        header = chance.sample(list(column_types), chance.randrange(2, 10))
        lines = ["\ufeff" * (file_no % 2) + ",".join(header)]
        for _ in range(chance.randrange(size // 8)):
            cells = [
                chance.choice(CELLS_BY_TYPE[column_types[name]]) for name in header
            ]
            lines.append(
                ",".join(chance.choice([cells] * 6 + [cells[:-1], [*cells, "x"], []]))
            )
        file_metadata = {
            "file_name": f"drop [{file_no}].csv",
            "landed_at": NEW_YEAR + timedelta(microseconds=file_no // 2),
        }
        rows += [
            {**file_metadata, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]
    return rows
