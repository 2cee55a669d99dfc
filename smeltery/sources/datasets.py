"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CONTACT_SCHEMA = (
    "customer_id bigint, customer_name string, customer_email string, customer_phone string, "
    "record_date timestamp, loaded_at timestamp"
)
SCHEMAS = {
    "shop_orders": "order_id bigint, customer_id bigint, product_id bigint, quantity int, order_date timestamp",
    "shop_customers": "customer_id bigint, name string, city string",
    "shop_products": "product_id bigint, name string, category string, price double",
    "landing_lines": "file_name string, line_no bigint, folder string, landed_at timestamp, line string",
    "drifting_lines": "file_name string, line_no bigint, landed_at timestamp, line string",
    "customer_profiles": (
        "customer_id string, customer_name string, email string, phone string, birthdate date, "
        "regis_date date, loaded_at timestamp"
    ),
    "stored_dim_customer": (
        "customer_id string, customer_name string, email string, phone string, birthdate date, "
        "row_hash string, is_current boolean, effective_from timestamp, end_date timestamp"
    ),
    "customer_contacts": _CONTACT_SCHEMA,
    "rejected_contacts": _CONTACT_SCHEMA,
    "customer_snapshots": "id bigint, name string, city string, table_version bigint",
    "patient_feed": (
        "patient_id bigint, gender string, age int, department string, hospital_id bigint, "
        "admission_time timestamp, discharge_time timestamp, "
        "_change_type string, _commit_version bigint, _commit_timestamp timestamp"
    ),
    "topic_messages": "partition_no int, msg_offset bigint, enqueued_at timestamp, msg_key binary, msg_value binary",
    "clickstream_events": (
        "event_id string, event_time timestamp, user_id string, session_id string, event_type string, "
        "page string, product_id string, product_category string, price double, quantity int, "
        "total_value double, device string, browser string, traffic_source string, country string, city string"
    ),
    "clickstream_log": "file_name string, line_no bigint, line string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a single file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat ``name type, ...`` DDL schema. Unlike Spark's parser, this needs no session."""
    return tuple(column.split()[0] for column in schema.split(","))
