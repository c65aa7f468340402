"""Hadoop FileSystem helpers for small marker and metadata files on any file system Spark is configured for."""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute and including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under ``base_dir`` that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, f"{base_dir}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by ``write_json``. Return None if it is missing or only partially written."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash of file metadata that changes when files at these paths are added, removed or rewritten."""
    digest = hashlib.sha256()
    for path in paths:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        summary = file_system.getContentSummary(hadoop_path)
        mtime = max(
            status.getModificationTime()
            for status in file_system.listStatus(hadoop_path)
        )
        digest.update(
            f"{qualify_path(spark, path)} {summary.getFileCount()} {summary.getLength()} {mtime}\n".encode()
        )
    return digest.hexdigest()[:16]
