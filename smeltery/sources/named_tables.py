"""Tables registered in the Spark catalog, so they can be read with ``spark.table`` and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery import files
from smeltery.session import storage_settings

_PUBLISHER_PROPERTY = "published_by"


class ExternalTableCatalog:
    """Manage external Parquet tables stored under ``root``.

    Replacement data is written to a new folder before the table location is updated. Readers see either
    all old rows or all new rows, and a table can be overwritten by a query that reads it. Files are never
    deleted, and writes to tables not created by this ``publisher`` are rejected.
    """

    def __init__(self, spark: SparkSession, root: str, publisher: str = "smeltery"):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.publisher = publisher

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite table ``name`` with ``df``, creating the table and namespace if needed."""
        exists = self._is_published(name)
        folder = files.allocate_folder_path(f"{self.root}/{name}", "rows")
        with storage_settings(self.spark):
            df.write.parquet(folder)
        if exists and self.spark.table(name).dtypes == df.dtypes:
            self.spark.sql(
                "ALTER TABLE IDENTIFIER({name}) SET LOCATION {folder}",
                name=name,
                folder=folder,
            )
            return
        if namespace := name.rpartition(".")[0]:
            self.spark.sql(
                "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER({name})", name=namespace
            )
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER({name})", name=name)
        ddl = "CREATE TABLE IDENTIFIER({name}) USING parquet LOCATION {folder} TBLPROPERTIES ({key} = {publisher})"
        self.spark.sql(
            ddl,
            name=name,
            folder=folder,
            key=_PUBLISHER_PROPERTY,
            publisher=self.publisher,
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows with Spark's ``INSERT``, matching columns by name. Not idempotent: reruns add duplicates."""
        if not self._is_published(name):
            self.replace(name, df)
            return
        with storage_settings(self.spark):
            df.to(self.spark.table(name).schema).write.insertInto(name)

    def _is_published(self, name: str) -> bool:
        if not self.spark.catalog.tableExists(name):
            return False
        properties = dict(
            self.spark.sql("SHOW TBLPROPERTIES IDENTIFIER({name})", name=name).collect()
        )
        if properties.get(_PUBLISHER_PROPERTY) != self.publisher:
            raise ValueError(f"{name} exists and was not published by {self.publisher}")
        return True
