"""Load CSV files into bronze tables using schema inference or schema evolution."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smeltery import files
from smeltery.functions.cells import parse_cell
from smeltery.functions.names import quoted
from smeltery.functions.times import at, utc_midnight
from smeltery.operators.joins import skew_join
from smeltery.session import run_concurrently
from smeltery.sources.datasets import SCHEMAS, load
from smeltery.sources.headers import read_by_header, with_inferred_types
from smeltery.sources.replay import replay_files
from smeltery.sources.table import Table, empty_dataframe
from smeltery.streaming.runner import catch_up, for_each_batch

# Map column aliases used in upstream order files to their canonical names.
ORDER_RENAMES = {
    "client_id": "customer_id",
    "qty": "quantity",
    "ordered_at": "order_date",
}
FILES_PER_BATCH = 10_000
FIRST_REFRESH = datetime(2025, 10, 1)

_RESERVED_COLUMNS = ("file_name", "write")
_RAW_SUFFIX = " (as sent)"
_VALUE_COLUMNS = {
    "long_value": ("bigint", "int"),
    "double_value": ("double",),
    "time_value": ("timestamp", "date"),
    "text_value": ("string",),
}


class EvolvingBronze:
    """Maintain a ``table`` that starts with ``base_schema`` and adds a string column for each new header name.

    Header names are trimmed of spaces, lowercased and mapped through ``renames``. A column is null
    for rows from files that lack it, whether they arrived before or after it was added.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base_schema: str,
        renames: Mapping[str, str],
    ):
        self.spark = spark
        self.types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(base_schema)
        }
        self.renames = renames
        self.table = Table(spark, path)
        Table(spark, path, f"file_name string, {base_schema}").create()

    def writer(self, folder: str) -> DataStreamWriter:
        """Build a writer whose stream only discovers new files in ``folder``; each batch parses them by header."""
        reader = self.spark.readStream.format("binaryFile").schema(
            self.spark.read.format("binaryFile").load([]).schema
        )
        new_files = reader.load(
            folder, recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
        )
        return for_each_batch(new_files.select("path"), self.table, self._load)

    def added_columns(self) -> list[str]:
        return self.table.read(partitions=()).columns[1 + len(self.types) :]

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch_df.collect()]
        if not paths:
            return
        lines = read_by_header(self.spark, paths, self._name)
        raw_columns = {
            name: F.col("cells")[name] for name in lines.schema["cells"].dataType.names
        }
        null_string = F.lit(None).cast("string")
        typed_columns = {
            name: parse_cell(raw_columns.get(name, null_string), data_type)
            for name, data_type in self.types.items()
        }
        columns = [
            value.alias(name) for name, value in (raw_columns | typed_columns).items()
        ]
        self.table.append(
            lines.select("file_name", *columns), position=batch_id, widen=True
        )

    def _name(self, raw_name: str) -> str:
        name = raw_name.strip(" ").lower()
        name = self.renames.get(name, name)
        return name + _RAW_SUFFIX if name in _RESERVED_COLUMNS else name


def load_inferred(spark: SparkSession, landing_dir: str, root: str) -> dict[str, Table]:
    """Overwrite one table under ``root`` per CSV folder in ``landing_dir``, inferring types that fit all values."""
    tables = {
        folder: Table(spark, f"{root}/{folder}")
        for folder in files.list_names(spark, landing_dir)
    }

    def load_folder(folder: str) -> None:
        raw_df = read_by_header(spark, [f"{landing_dir}/{folder}"]).select("cells.*")
        if raw_df.columns:
            tables[folder].replace(with_inferred_types(raw_df))

    run_concurrently(spark, *[partial(load_folder, folder) for folder in tables])
    return {folder: table for folder, table in tables.items() if table.exists()}


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order files with schema drift and return every row with the values of any added columns."""
    root = files.create_temp_folder(spark, "evolving-bronze")
    job = EvolvingBronze(spark, f"{root}/orders", SCHEMAS["shop_orders"], ORDER_RENAMES)
    lines = load(spark, data_dir, "drifting_lines").withColumn(
        "folder", F.lit("orders")
    )
    for _ in _land_raw_files(lines, f"{root}/landing", F.unix_micros("landed_at")):
        catch_up(spark, job.writer(f"{root}/landing/orders"))
    name_value_pairs = [
        F.concat(F.lit(f"{name.removesuffix(_RAW_SUFFIX)}="), quoted(name))
        for name in job.added_columns()
    ]
    added_values = F.sort_array(
        F.filter(F.array(*name_value_pairs).cast("array<string>"), F.isnotnull)
    )
    return job.table.read().select("file_name", *job.types, added_values.alias("added"))


def bronze_csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored value and its inferred type after two loads: files before October 2025, then all files."""
    root = files.create_temp_folder(spark, "inferred-bronze")
    lines = load(spark, data_dir, "landing_lines")
    before_cutoff = F.col("landed_at") < at(FIRST_REFRESH)
    value_schema = ", ".join(
        f"{name} {types[0]}" for name, types in _VALUE_COLUMNS.items()
    )
    snapshots = [
        empty_dataframe(
            spark,
            f"refresh_no int, folder string, column_name string, data_type string, {value_schema}",
        )
    ]
    for refresh_no, arrival_filter in {1: before_cutoff, 2: ~before_cutoff}.items():
        list(
            _land_raw_files(
                lines.filter(arrival_filter), f"{root}/landing", F.lit(refresh_no)
            )
        )
        for folder, table in load_inferred(
            spark, f"{root}/landing", f"{root}/bronze"
        ).items():
            df = table.read()
            cells = F.array(
                *[_typed_cell_struct(name, data_type) for name, data_type in df.dtypes]
            )
            snapshots.append(
                df.select(F.lit(refresh_no), F.lit(folder), F.inline(cells))
            )
    return reduce(DataFrame.union, snapshots)


def _land_raw_files(
    lines: DataFrame, landing_dir: str, delivery_id: Column
) -> Iterator[int]:
    """Replay archived files with their original headers, using empty column names if a header is missing."""
    header_lines = lines.filter((F.col("line_no") == 1) & F.col("line").rlike(r"\S"))
    lines_with_header = skew_join(
        lines,
        header_lines.select("file_name", F.col("line").alias("header")),
        ["file_name"],
        "left",
    )
    return replay_files(
        lines_with_header.withColumn("delivery", delivery_id),
        landing_dir,
        F.coalesce("header", F.lit(",")),
    )


def _typed_cell_struct(name: str, data_type: str) -> Column:
    value = utc_midnight(quoted(name)) if data_type == "date" else F.col(quoted(name))
    value_fields = [
        (value if data_type in types else F.lit(None)).cast(types[0]).alias(column)
        for column, types in _VALUE_COLUMNS.items()
    ]
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(data_type).alias("data_type"),
        *value_fields,
    )
