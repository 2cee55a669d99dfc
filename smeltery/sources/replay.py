"""Replay archived data through the job that originally ingested it, for backfills and recovery drills.

Archived rows are staged unchanged as files in one distributed write. Each delivery is then
published by a folder rename, and the caller runs its job between deliveries.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery import files
from smeltery.session import storage_settings

NUM_DELIVERIES = 3
LINES_PER_PIECE = 250_000


def file_row_index() -> Column:
    """Return a row's index in its Parquet file, used as the arrival order for archives without arrival times."""
    return F.col("_metadata.row_index")


def delivery_number(
    df: DataFrame, arrival: Column, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign rows to similarly sized deliveries by quantiles of the numeric ``arrival``; ties share a delivery."""
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    bounds = df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.03 / num_deliveries
    )
    return F.size(
        F.filter(F.lit(bounds).cast("array<double>"), lambda bound: bound < arrival)
    )


def replay_rows(
    df: DataFrame, arrival: Column, input_dir: str, num_deliveries: int = NUM_DELIVERIES
) -> Iterator[int]:
    """Replay ``df`` into ``input_dir`` as Parquet files, yielding each delivery number once it is published."""
    spark = df.sparkSession
    staging_dir = f"{files.create_temp_folder(spark, 'replay')}/held"
    deliveries_df = df.withColumn(
        "delivery", delivery_number(df, arrival, num_deliveries)
    )
    with storage_settings(spark):
        deliveries_df.write.partitionBy("delivery").parquet(staging_dir)
    for delivery in _list_deliveries(spark, staging_dir):
        files.move(
            spark, f"{staging_dir}/delivery={delivery}", f"{input_dir}/{delivery}"
        )
        yield delivery


def replay_files(
    lines: DataFrame,
    landing_dir: str,
    header: Column | None = None,
    lines_per_piece: int = LINES_PER_PIECE,
) -> Iterator[int]:
    """Replay archived text files into ``<landing_dir>/<folder>``, yielding each delivery number once it is published.

    ``lines`` must have ``delivery``, ``folder``, ``file_name``, ``line_no`` and ``line``. Large files
    are split into chunks so that no single task writes a whole file. If given, ``header`` is
    prepended to every chunk that does not start with the file's own header line.
    """
    spark = lines.sparkSession
    staging_dir = f"{files.create_temp_folder(spark, 'replay')}/held"
    keys = ["delivery", "folder", "file_name", "piece"]
    chunks = lines.withColumn(
        "piece", F.floor((F.col("line_no") - 1) / lines_per_piece)
    ).repartition(*keys)
    if header is not None:
        is_chunk_start = (
            F.row_number().over(Window.partitionBy(*keys).orderBy("line_no")) == 1
        )
        is_header = (F.col("line_no") == 1) & F.col("line").rlike(r"\S")
        chunks = chunks.withColumn(
            "line",
            F.concat_ws("\n", F.when(is_chunk_start & ~is_header, header), "line"),
        )
    chunks.sortWithinPartitions(*keys, "line_no").select(
        *keys, "line"
    ).write.partitionBy(*keys).text(staging_dir)
    for delivery in _list_deliveries(spark, staging_dir):
        for folder in files.list_names(
            spark, f"{staging_dir}/delivery={delivery}", "folder="
        ):
            target = f"{landing_dir}/{folder.removeprefix('folder=')}/{delivery}"
            files.move(spark, f"{staging_dir}/delivery={delivery}/{folder}", target)
        yield delivery


def _list_deliveries(spark: SparkSession, staging_dir: str) -> list[int]:
    return sorted(
        int(name.removeprefix("delivery="))
        for name in files.list_names(spark, staging_dir, "delivery=")
    )
