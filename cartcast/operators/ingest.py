"""Parse the lines of incoming CSV files into typed events.

Input is a table of lines (``file_name``, ``line_no``, ``line_text``) where line 1 is the header.
Each file is parsed with its own header; Spark's CSV reader would apply one header to all files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import (
    with_pushdown_barrier,
    first_true_name,
    alias_columns,
)
from cartcast.functions.text import parse_integer, split_csv_line, unquote
from cartcast.functions.times import from_epoch_millis
from cartcast.operators.skew import (
    Lookup,
    RunningAggregate,
    repartition_small_input,
    with_file_lookup,
    with_running_aggregates,
)

# Source CSV columns: event type, item id, epoch milliseconds, user id and optional transaction id.
REQUIRED_COLUMNS = ("event", "itemid", "timestamp", "visitorid")
BASKET_COLUMN = "transactionid"

FILE_REPORT = (
    "file_name",
    "status",
    "missing_columns",
    "has_transaction_id",
    "data_lines",
)
EVENT_COLUMNS = (
    "event_seq",
    "user_id",
    "item_id",
    "event_type",
    "event_ts",
    "transaction_id",
)

_COLUMNS = (*REQUIRED_COLUMNS, BASKET_COLUMN)


def check_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header, returning ``FILE_REPORT`` columns and the layout for ``parse_lines``.

    ``status`` is ``no_header``, ``missing_columns`` or ``ok``. Column names must match exactly.
    """
    text = F.regexp_replace("line_text", r"^\x{FEFF}", "")
    header_names = F.when(
        ~text.isin("", "\r"), F.transform(split_csv_line(text), unquote)
    )
    headers = lines.filter("line_no = 1").select(
        "file_name", header_names.alias("names")
    )
    line_stats = lines.groupBy("file_name").agg(
        F.expr("count_if(line_no != 1) AS data_lines"),
        F.expr("min(line_no) AS first_line"),
        F.expr("max(line_no) - min(line_no) + 1 AS line_span"),
    )

    present = F.coalesce("names", F.array())
    missing = F.array_except(F.lit(list(REQUIRED_COLUMNS)), present)
    error = first_true_name(
        {"no_header": F.isnull("names"), "missing_columns": F.size(missing) > 0}
    )
    positions = {
        name: (F.array_position(present, name) - 1).cast("int") for name in _COLUMNS
    }
    return line_stats.join(headers, "file_name", "left").select(
        "file_name",
        F.coalesce(error, F.lit("ok")).alias("status"),
        missing.alias("missing_columns"),
        F.array_contains(present, BASKET_COLUMN).alias("has_transaction_id"),
        "data_lines",
        "first_line",
        "line_span",
        F.struct(*alias_columns(positions)).alias("positions"),
    )


def parse_lines(lines: DataFrame, files: DataFrame, first_seq: int = 0) -> DataFrame:
    """Parse the data lines of valid ``files`` into typed columns, setting ``error`` on invalid lines.

    ``event_seq`` starts from ``first_seq``, follows file name and line number order, and may have
    gaps. It is derived from a running total over the files, which avoids sorting the lines.
    """
    layouts = with_running_aggregates(
        files.filter("status = 'ok'"),
        ["file_name"],
        [RunningAggregate("lines_before", ("status",), "sum", "line_span")],
    ).selectExpr(
        "file_name",
        "positions",
        f"{first_seq} + lines_before - first_line AS seq_shift",
    )

    data_lines = repartition_small_input(lines).filter("line_no != 1")
    tokenized = with_file_lookup(
        data_lines, Lookup(layouts, ("file_name",), "inner")
    ).withColumn("fields", split_csv_line(F.col("line_text")))
    raw_values = {
        name: unquote(F.expr(f"get(fields, positions.{name})")) for name in _COLUMNS
    }
    typed = tokenized.withColumns(raw_values).select(
        "file_name",
        "line_no",
        F.expr("seq_shift + line_no AS event_seq"),
        with_pushdown_barrier(
            user_id=parse_integer(F.col("visitorid")),
            item_id=parse_integer(F.col("itemid")),
            event_type=F.nullif("event", F.lit("")),
            event_ts=from_epoch_millis(parse_integer(F.col("timestamp"))),
            transaction_id=parse_integer(F.col(BASKET_COLUMN)),
        ),
    )
    required = ("event_ts", "user_id", "item_id", "event_type")
    return typed.withColumn(
        "error", first_true_name({f"bad_{c}": F.isnull(c) for c in required})
    )


def clean_events(lines: DataFrame, files: DataFrame, first_seq: int = 0) -> DataFrame:
    """Return the lines that have a user, item, event type and timestamp, in the event log schema.

    Duplicate lines, negative ids and unknown event types are kept.
    """
    return (
        parse_lines(lines, files, first_seq)
        .filter("error IS NULL")
        .select(*EVENT_COLUMNS)
    )


def dropped_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Report the count and first line number of lines ``clean_events`` rejects, per file and error."""
    return (
        parse_lines(lines, files)
        .filter("error IS NOT NULL")
        .groupBy("file_name", "error")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
    )
