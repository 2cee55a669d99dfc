"""Corpus table schemas, and helpers to load, project and sample operator inputs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.files import temporary_scratch
from smeltery.operators.sizing import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, so other columns are pruned and cannot collide with an operator's columns."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def document_key() -> Column:
    """Build a key for joining results back to source rows, even when IDs are null or shared by different texts."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def fold_id(num_folds: int = 5) -> Column:
    """Return a document's train/test fold. It depends only on the ID, so it is stable across runs."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


@temporary_scratch()
def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    *,
    balanced: bool = False,
) -> pa.Table:
    """Sample up to ``max_rows`` documents by ID hash, returning their full ``text`` and ``label``.

    With ``balanced``, each label gets at most half of ``max_rows``. The longest documents are then
    dropped until the sample fits in ``max_bytes``. Labels other than 0 and 1 are ignored, and an ID
    with both labels resolves to 1.
    """
    texts = select_texts(docs)
    valid_labels = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )

    def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
        return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    if balanced:
        valid_labels = materialize(valid_labels)
        sampled_labels = sample_by_hash(
            valid_labels.filter("label = 0"), max_rows // 2
        ).union(sample_by_hash(valid_labels.filter("label = 1"), max_rows // 2))
    else:
        sampled_labels = sample_by_hash(valid_labels, max_rows)
    sample = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    )
    sizes = sample.select("doc_id", F.octet_length("text").alias("size"))
    cumulative_sizes = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy("size", "doc_id"))
    )
    capped_sample = sample.join(
        F.broadcast(cumulative_sizes.filter(F.col("total") <= max_bytes)),
        "doc_id",
        "left_semi",
    )
    return capped_sample.toArrow().sort_by("doc_id")
