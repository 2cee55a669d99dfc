"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_block_cleanup: ContextVar[ExitStack | None] = ContextVar("block_cleanup", default=None)
_owned_folders: set[str] = set()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder that all executors can access. It is deleted when the application exits.

    The folder is created under the shared ``spark.checkpoint.dir``, which may be unset only in
    local mode.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if cleanup := _block_cleanup.get():
        cleanup.callback(file_system.cancelDeleteOnExit, path)
        cleanup.callback(file_system.delete, path, True)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the temporary folders created in a block or decorated function on exit, so they do not accumulate.

    DataFrames that read from these folders must not be used afterwards.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_block_cleanup.reset, _block_cleanup.set(cleanup))
        yield


def allocate_folder_path(parent: str, prefix: str) -> str:
    """Return a unique path for a new folder and register it as owned by this process."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex[:8]}"
    _owned_folders.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder this process got from ``allocate_folder_path``, or one of its partitions. Ignore other paths."""
    if _owned_folders.isdisjoint({folder, folder.rpartition("/")[0]}):
        return False
    file_system, path = _resolve(spark, folder)
    return file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the folder does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if name.startswith(prefix))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, file: str) -> str:
    file_system, path = _resolve(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    temp_file = f"{file}.draft-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, temp_file)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_file, file)


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
