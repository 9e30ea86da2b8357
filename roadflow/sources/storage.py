"""Helpers for paths, small JSON documents and work folders on any Spark-supported file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def child(folder: str, *names: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that is unambiguous across libraries and machines."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def full_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as it appears in Spark file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, child(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_completed_folders(spark: SparkSession, root: str, depth: int) -> list[str]:
    """List full paths of folders containing ``_SUCCESS``, up to ``depth`` levels below ``root``."""
    escaped_root, markers = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", full_path(spark, root)),
        [],
    )
    for level in range(depth + 1):
        fs, pattern = _get_fs_and_path(
            spark, child(escaped_root, *["*"] * level, "_SUCCESS")
        )
        markers += [
            status.getPath().toString() for status in fs.globStatus(pattern) or []
        ]
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def delete_owned_path(spark: SparkSession, folder: str) -> None:
    """Recursively delete a path. The caller must have created it under a previously unused name."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def write_document(spark: SparkSession, folder: str, name: str, content: Any) -> None:
    """Write a small JSON document to a temporary file, then rename it into place once complete."""
    fs, temp_path = _get_fs_and_path(
        spark, child(folder, f"_{name}.{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2, allow_nan=False).encode())
    finally:
        stream.close()
    _, target_path = _get_fs_and_path(spark, child(folder, name))
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        # Only the FileContext API exposes a rename that overwrites an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, target_path, options)


def read_document(
    spark: SparkSession, folder: str, name: str, default: Any = None
) -> Any:
    """Read a small JSON document, or return ``default`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, child(folder, name))
    if not fs.exists(hadoop_path):
        return default
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="roadflow-")


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder in the shared folder. It is deleted when the application exits."""
    folder = child(shared_folder(spark), f"roadflow-{purpose}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders created inside a ``with`` block when it exits.

    DataFrames that read from them cannot be used afterwards; published results are not affected.
    """
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            delete_owned_path(spark, folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in the shared folder and read it back.

    Unlike a cache, the table survives executor loss and has a known size, which determines
    whether a downstream join can broadcast it.
    """
    spark = rows.sparkSession
    folder = child(create_work_folder(spark, purpose), "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a table, or a huge value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame via Arrow, so reads need no Python worker."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
