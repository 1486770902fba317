"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the files Spark would read from a file, directory or glob; empty if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        return []
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return sorted(map(normalize_path, files_df.inputFiles()))


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size of each file under a file, directory or glob, including hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    sizes = {}
    pending = list(fs.globStatus(hadoop_path) or ())
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending += fs.listStatus(status.getPath())
        else:
            sizes[status.getPath().toString()] = status.getLen()
    return sizes


def list_matching_names(spark: SparkSession, glob: str) -> list[str]:
    """List the names of the files and directories that match a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, glob)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def normalize_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a canonical path that its readers accept."""
    return unquote(uri.replace(":///", ":/", 1))


def normalize_path_column(uris: Column) -> Column:
    """Normalize a column of file URIs; see :func:`normalize_path`."""
    escaped = replace(uris, lit("+"), lit("%2B"))
    return url_decode(replace(escaped, lit(":///"), lit(":/")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in path)


def as_glob(path: str) -> str:
    """Return a glob matching only ``path``. Streams accept a single file only in this form."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_parquet_schema(spark: SparkSession, path: str) -> pa.Schema | None:
    """Read the footer schema of a Parquet file, or of one in a directory, without a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.isFile() and not status.getPath().getName().startswith(("_", ".")):
            with closing(fs.open(status.getPath())) as stream:
                # A Parquet file ends with its footer, the footer length, and four magic bytes.
                stream.seek(status.getLen() - 8)
                stream.seek(
                    status.getLen() - 8 - int.from_bytes(stream.readNBytes(4), "little")
                )
                return pq.read_schema(pa.BufferReader(stream.readAllBytes()))
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small binary file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Create a new file or directory atomically, so readers never see partial output.

    ``write`` is called with a hidden staging path, which is renamed once the write completes.
    """
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write(staging_path)
    rename(spark, staging_path, path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the file or directory ``draft`` to ``path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by someone else.")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file using :func:`write_atomically`."""
    write_atomically(
        spark, path, lambda staging_path: write_text(spark, staging_path, text)
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, for which PySpark has no public API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
