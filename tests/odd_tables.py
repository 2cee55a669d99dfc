"""Small input tables with the edge cases their sources allow. All data quality issues are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from smeltery.sources.datasets import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "customer_profiles": {"loaded_at"},
    "customer_contacts": {"loaded_at"},
    "rejected_contacts": {"loaded_at"},
    "customer_snapshots": {"table_version"},
    "stored_dim_customer": {"effective_from", "is_current", "row_hash"},
    "patient_feed": {"_change_type", "_commit_version", "_commit_timestamp"},
    "topic_messages": {"partition_no", "msg_offset", "enqueued_at"},
    "clickstream_events": {"event_id", "event_time", "event_type", "session_id"},
    "landing_lines": {"file_name", "line_no", "folder", "landed_at", "line"},
    "drifting_lines": {"file_name", "line_no", "landed_at", "line"},
    "clickstream_log": {"file_name", "line_no", "line"},
}
# Skew each of these columns by assigning a single value to a third of the rows.
HOT_KEY_COLUMNS = {
    "shop_orders": ["order_id", "customer_id", "product_id"],
    "customer_profiles": ["customer_id"],
    "customer_contacts": ["customer_id"],
    "rejected_contacts": ["customer_email"],
    "customer_snapshots": ["id"],
    "stored_dim_customer": ["customer_id"],
    "patient_feed": ["patient_id", "department", "hospital_id"],
    "topic_messages": ["msg_value"],
    "clickstream_events": ["session_id", "user_id", "product_id"],
}
# Row positions are unique in these tables, so duplicates get a new line number or offset.
POSITION_COLUMNS = {
    "landing_lines": "line_no",
    "drifting_lines": "line_no",
    "clickstream_log": "line_no",
    "topic_messages": "msg_offset",
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables in random row order, injecting hot keys, nulls, empty strings and duplicate rows."""
    for table_name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        edge_case_rows = _inject_edge_cases(
            table_name, table.to_pylist(), random.Random(table_name)
        )
        pq.write_table(
            pa.Table.from_pylist(edge_case_rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_table(f"{source_dir}/{table_name}.parquet").slice(0, 0),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)


def _inject_edge_cases(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    for column in HOT_KEY_COLUMNS.get(table_name, ()):
        hot_key = rng.choice([row[column] for row in rows if row[column]])
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_key
    for row in rows:
        for column, value in row.items():
            if (
                column not in NON_NULLABLE_COLUMNS.get(table_name, ())
                and rng.random() < 0.04
            ):
                row[column] = rng.choice([None, ""]) if isinstance(value, str) else None
    if table_name == "clickstream_events":
        # The source guarantees that rows with the same event_id are exact duplicates.
        rows_by_event_id = {row["event_id"]: row for row in rows}
        rows = [rows_by_event_id[row["event_id"]] for row in rows]
    duplicates = [dict(row) for row in rng.choices(rows, k=len(rows) // 5)]
    if position_column := POSITION_COLUMNS.get(table_name):
        for position, row in enumerate(
            duplicates, max(row[position_column] for row in rows) + 1
        ):
            row[position_column] = position
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))
