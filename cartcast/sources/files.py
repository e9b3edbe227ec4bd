"""Small-file helpers built on the Hadoop FileSystem API, supporting any path Spark can read."""

import json
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the folders directly under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Only for uniquely named ones the caller created in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def move_files(spark: SparkSession, folder: str, prefix: str) -> None:
    """Move each file in ``folder`` to ``prefix`` plus its name, tolerating concurrent moves."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    for source in [entry.getPath() for entry in fs.listStatus(hadoop_path)]:
        _, target = resolve_hadoop_path(spark, prefix + source.getName())
        try:
            if not fs.rename(source, target):
                raise OSError(f"Cannot move {source} to {target}")
        except (OSError, Py4JJavaError):
            if not fs.exists(target):
                raise


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json_atomically(spark: SparkSession, path: str, content: Any) -> bool:
    """Atomically create a JSON file. Return False if ``path`` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    return fs.rename(temp_path, hadoop_path)
