"""Scratch tables in the cluster's shared folder.

Results that are read more than once are materialized there as Parquet. This tolerates executor
loss, enables column pruning in later reads, and gives the planner accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartcast.errors import CartcastError
from cartcast.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which also holds model training checkpoints.

    If none is configured, a local session uses a temporary folder and a cluster raises an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise CartcastError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="cartcast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application or the current scope exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams do not leak them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def suspend_scratch_scope() -> Iterator[None]:
    """Exclude scratch folders created inside the block from the current scope's cleanup."""
    token = _scoped_folders.set(None)
    try:
        yield
    finally:
        _scoped_folders.reset(token)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it.

    ``options``, such as ``compression``, are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
