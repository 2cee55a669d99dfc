"""Schema inference for CSV files in the landing zone, per file and per folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.cells import compatible_types, narrowest_type
from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize
from smeltery.sources.datasets import load
from smeltery.sources.landing import CSV_DIALECT

_QUOTED_CELL = r'(?<![^,])"(?:[^"\\]++|\\.)*+"'


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column, per file and per folder.

    Each cell is mapped to its set of compatible types, and the sets are intersected before the
    shuffle, so a file of any size contributes one row per column and input partition. The number of
    cells exploded from a line is bounded by its comma count, regardless of how wide other files are.
    """
    is_header = F.col("line_no") == 1
    max_columns = (
        lines.filter(is_header).agg(F.max(_cell_count(F.col("line")))).first()[0] or 1
    )
    cell_columns = [f"cell_{i}" for i in range(max_columns)]
    row = F.from_csv(
        "line", ", ".join(f"{name} string" for name in cell_columns), CSV_DIALECT
    )
    header_cells = F.when(is_header, _cell_count(F.col("line"))).alias("header_cells")
    max_cells = (F.regexp_count("line", F.lit(",")) + 1).alias("most_cells")
    line_cells = F.slice(F.array(*cell_columns), 1, F.col("most_cells"))
    cells = lines.select(
        "folder",
        "file_name",
        "line_no",
        header_cells,
        max_cells,
        F.inline(F.array(row)),
    ).select(
        "folder",
        "file_name",
        "line_no",
        "header_cells",
        F.posexplode(line_cells).alias("offset", "cell"),
    )
    has_value = ~is_header & (F.col("cell") != "")
    per_file = materialize(
        cells.groupBy(
            "folder", "file_name", (F.col("offset") + 1).alias("position")
        ).agg(
            F.max("header_cells").alias("header_cells"),
            F.max(F.when(is_header, F.coalesce("cell", F.lit("")))).alias(
                "column_name"
            ),
            F.count_if(has_value).alias("filled_cells"),
            F.bit_and(F.when(has_value, compatible_types(F.col("cell")))).alias(
                "file_fits"
            ),
        )
    )
    per_folder = per_file.groupBy("folder", "position").agg(
        F.bit_and("file_fits").alias("folder_fits")
    )
    header_columns = per_file.filter(F.col("position") <= F.col("header_cells"))
    return skew_join(header_columns, per_folder, ["folder", "position"]).select(
        "folder",
        "file_name",
        "position",
        "column_name",
        "filled_cells",
        narrowest_type(F.col("file_fits")).alias("file_type"),
        narrowest_type(F.col("folder_fits")).alias("folder_type"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's inferred column types alongside its folder's, to detect schema drift."""
    return infer_column_types(load(spark, data_dir, "landing_lines"))


def _cell_count(line: Column) -> Column:
    return F.regexp_count(F.regexp_replace(line, _QUOTED_CELL, ""), F.lit(",")) + 1
