"""Parquet tables with atomic, idempotent writes.

Plain Parquet cannot be overwritten while it is being read, and retrying an append duplicates
rows. Each write therefore goes to its own folder, and a small commit file, written last, lists
the folders that make up the table::

    <table>/write=0-5d41402a/part-....parquet
    <table>/write=1-7d793037/part-....parquet
    <table>/_commits/0000000001.json

A failed write leaves no commit file and is never visible. Nothing is overwritten or deleted, so
existing DataFrames keep reading their snapshot. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery import files
from smeltery.functions.names import quoted
from smeltery.operators.joins import null_safe_anti_join
from smeltery.session import storage_settings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """Metadata for a table snapshot. ``position`` tracks job progress: a batch ID, source version or timestamp."""

    number: int = -1
    folders: Sequence[str] = ()
    added: Sequence[str] = ()
    schema: dict | None = None
    partition_by: str | None = None
    position: int | None = None

    def reached(self, position: int | None) -> bool:
        return (
            position is not None
            and self.position is not None
            and self.position >= position
        )


class Table:
    """A table backed by a commit log. With a declared ``schema``, it reads as empty until the first write.

    A write is skipped if the table has already reached its ``position``. This lets a job be
    restarted, or a micro-batch be replayed, without creating duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if schema else None
        self.partition_by = partition_by
        self.file_format = file_format
        self._head = Commit()

    def head(self) -> Commit:
        """Return the latest commit, using exponential search from the cached one to avoid listing the commit log."""
        version, step = self._head.number, 1
        while step:
            found = files.exists(self.spark, self._note_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version > self._head.number:
            self._head = self._note(version)
        return self._head

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.head().number >= 0

    def reached(self, position: int) -> bool:
        """Return whether a write at or after ``position`` has been committed."""
        return self.head().reached(position)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        head = self.head()
        return self._scan(
            head,
            (
                head.folders
                if partitions is None
                else list(filter(_partition_filter(partitions), head.folders))
            ),
        )

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions."""
        return set(map(_partition_value, self.head().folders))

    def added_at(self, position: int) -> DataFrame:
        """Return the rows written by the first commit to reach ``position``."""
        commit = self._first_to_reach(position)
        return self._scan(commit, commit.added)

    def kept_at(self, position: int) -> DataFrame:
        """Return the existing rows retained by the first commit to reach ``position``."""
        commit = self._first_to_reach(position)
        return self._scan(
            commit, [folder for folder in commit.folders if folder not in commit.added]
        )

    def obsolete_folders(self) -> list[str]:
        """List folders from superseded or failed writes. They are safe to delete once no job is using the table."""
        active_folders = set(self.head().folders)
        partitioned_writes = {
            folder.split("/")[0] for folder in active_folders
        } - active_folders
        folders = (
            set(files.list_names(self.spark, self.path, "write=")) - partitioned_writes
        )
        for write_dir in partitioned_writes:
            folders.update(self._partition_folders(write_dir, self.head().partition_by))
        return [f"{self.path}/{folder}" for folder in sorted(folders - active_folders)]

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either from ``df`` or empty with its declared schema."""
        if self.exists():
            return
        if df is None:
            self.advance(None)
        else:
            self.append(df)

    def advance(self, position: int | None) -> None:
        """Record ``position`` in an empty commit, without writing data files."""
        head = self.head()
        if not head.reached(position):
            schema = self._schema_at(head)
            partition_by = self.partition_by or head.partition_by
            self._publish(
                Commit(
                    head.number + 1,
                    head.folders,
                    (),
                    schema.jsonValue(),
                    partition_by,
                    position,
                )
            )

    def append(
        self, df: DataFrame, *, position: int | None = None, widen: bool = False
    ) -> None:
        """Append rows without rewriting files. ``widen`` merges the schemas, filling missing columns with null."""
        if widen:
            df = self.read(partitions=()).unionByName(df, allowMissingColumns=True)
        self._commit(df, lambda folder: True, position, conform=not widen)

    def replace(
        self,
        df: DataFrame,
        *,
        position: int | None = None,
        gate: Callable[[], None] | None = None,
    ) -> None:
        """Replace all rows. ``gate`` is a pre-commit check that can raise to keep the new rows from being published."""
        self._commit(df, lambda folder: False, position, gate)

    def replace_partitions(
        self, partitions: Collection, df: DataFrame, *, position: int | None = None
    ) -> None:
        """Drop ``partitions`` and append ``df`` in a single commit. The new rows may belong to any partition."""
        is_dropped = _partition_filter(partitions)
        self._commit(df, lambda folder: not is_dropped(folder), position)

    def rearrange(self, apply_layout: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table with the file layout and sort order from ``apply_layout``, preserving partition values."""
        head = self.head()
        if head.folders:
            added = self._write(
                apply_layout(self._load(head, head.folders)),
                head.number + 1,
                head.partition_by,
            )
            self._publish(
                replace(head, number=head.number + 1, folders=added, added=added)
            )

    def _schema_at(self, commit: Commit) -> StructType:
        if not self.schema and not commit.schema:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.schema or StructType.fromJson(commit.schema)

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = self._schema_at(commit)
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self._load(commit, folders).select(*map(quoted, schema.names))

    def _load(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self._schema_at(commit))
            .option("basePath", self.path)
        )
        return reader.load([f"{self.path}/{folder}" for folder in folders]).drop(
            "write"
        )

    def _commit(
        self,
        df: DataFrame,
        should_retain: Callable[[str], bool],
        position: int | None,
        gate: Callable[[], None] | None = None,
        conform: bool = True,
    ) -> None:
        head = self.head()
        if head.reached(position):
            log.info(
                "%s already has position %s; nothing is written", self.path, position
            )
            return
        retained = list(filter(should_retain, head.folders))
        schema = self._schema_at(head) if retained else self.schema
        if schema and conform:
            df = df.select(*map(quoted, schema.names)).to(schema.toNullable())
        version = head.number + 1
        partition_by = self.partition_by or head.partition_by
        added = self._write(df, version, partition_by)
        if gate:
            gate()
        position = head.position if position is None else position
        self._publish(
            Commit(
                version,
                [*retained, *added],
                added,
                df.schema.jsonValue(),
                partition_by,
                position,
            )
        )

    def _write(
        self, df: DataFrame, version: int, partition_by: str | None
    ) -> list[str]:
        target = files.allocate_folder_path(self.path, f"write={version}")
        with storage_settings(df.sparkSession):
            df.write.save(target, self.file_format, partitionBy=partition_by)
        write_dir = target.removeprefix(f"{self.path}/")
        return (
            self._partition_folders(write_dir, partition_by)
            if partition_by
            else [write_dir]
        )

    def _partition_folders(self, write_dir: str, partition_by: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in files.list_names(
                self.spark, f"{self.path}/{write_dir}", f"{partition_by}="
            )
        ]

    def _first_to_reach(self, position: int) -> Commit:
        commit = self.head()
        if not commit.reached(position):
            raise ValueError(
                f"the table at {self.path} has not reached position {position}"
            )
        while commit.number > 0 and (previous := self._note(commit.number - 1)).reached(
            position
        ):
            commit = previous
        return commit

    def _publish(self, commit: Commit) -> None:
        files.publish_text(
            self.spark, self._note_path(commit.number), json.dumps(asdict(commit))
        )
        self._head = commit
        log.info(
            "%s is at commit %s, position %s", self.path, commit.number, commit.position
        )

    def _note(self, version: int) -> Commit:
        return Commit(
            **json.loads(files.read_text(self.spark, self._note_path(version)))
        )

    def _note_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def merge_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to ``totals``, grouping by ``keys`` and summing all other columns."""
    sums = [F.sum(name).alias(name) for name in totals.columns if name not in keys]
    return increments.select(*totals.columns).union(totals).groupBy(*keys).agg(*sums)


def add_to_totals(
    totals: Table, increments: DataFrame, keys: Sequence[str], position: int
) -> None:
    """Add ``increments`` to a small table of running totals."""
    totals.replace(merge_totals(totals.read(), increments, keys), position=position)


def append_new_rows(table: Table, df: DataFrame, position: int | None = None) -> None:
    """Append only rows not already in the table, so reloading a source is idempotent."""
    table.append(null_safe_anti_join(df, table.read()), position=position)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a table in a temporary folder and read it back."""
    table = Table(
        df.sparkSession, f"{files.create_temp_folder(df.sparkSession, 'tables')}/{name}"
    )
    table.replace(df)
    return table.read()


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _partition_filter(partitions: Collection) -> Callable[[str], bool]:
    partition_values = set(map(str, partitions))
    return lambda folder: _partition_value(folder) in partition_values
