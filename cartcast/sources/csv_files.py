"""Reader that loads raw CSV files as a table of numbered lines."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.operators.skew import Lookup, with_file_lookup
from cartcast.scratch import materialize
from cartcast.sources import files


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the files at ``path``, which may be a file, a folder or a glob pattern.

    ``line_no`` is 1 for the header and increases monotonically, with gaps at file split boundaries:
    each split is numbered from its byte offset, so that splits can be processed independently.
    An empty file yields one blank line, so that it is reported as missing its header. Line text is
    never shuffled.
    """
    if not files.glob_exists(spark, path):
        raise InputError(f"There is no input file at {path}")
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        _normalize_file_uri("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("piece_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    # File splits depend on cluster size, so materialize to keep line numbers stable across passes.
    raw_lines = materialize(text_df)
    split_keys = ("file_name", "piece_start")
    splits = materialize(
        raw_lines.groupBy(*split_keys).agg(F.min("read_order").alias("first_read"))
    )
    lines = with_file_lookup(raw_lines, Lookup(splits, split_keys, "inner")).selectExpr(
        "file_name", "piece_start + read_order - first_read + 1 AS line_no", "line_text"
    )

    # Empty files produce no tasks, so they only appear in Spark's file listing.
    paths = spark.createDataFrame(
        pa.table({"path": pa.array(text_df.inputFiles(), pa.string())})
    )
    empty_files = paths.select(_normalize_file_uri("path")).join(
        splits, "file_name", "left_anti"
    )
    return lines.union(
        materialize(empty_files.selectExpr("*", "1L AS line_no", "'' AS line_text"))
    )


def _normalize_file_uri(uri_column: str) -> Column:
    """Normalize URIs such as ``file:///a`` to ``file:/a``."""
    return F.regexp_replace(uri_column, r"^(\w+):///", "$1:/").alias("file_name")
