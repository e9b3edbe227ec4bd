"""Profile the event log and topic: data quality, distinct counts, hot keys and feature quantiles."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.columns import union_all
from cartcast.functions.events import has_unknown_type, has_required_fields
from cartcast.functions.times import seconds_between, utc_date
from cartcast.operators.events import usable_events
from cartcast.operators.skew import RunningAggregate, with_running_aggregates
from cartcast.schemas import ENTITY_KEYS, HISTORY_FEATURES

# 2**14 HyperLogLog registers: a standard error of 0.8% in about 8 KB.
_DISTINCT_SKETCH_BITS = 14

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

_LATENESS_THRESHOLDS_SECONDS = {
    "over_a_minute": 60,
    "over_an_hour": 3_600,
    "over_a_day": 86_400,
}


def daily_quality(log: DataFrame) -> DataFrame:
    """Count total, unusable, unknown-type, duplicate and out-of-order rows per UTC day.

    A row is out of order if an earlier log row for the same user has a later event time.
    """
    dedup_columns = [name for name in log.columns if name != "event_seq"]
    row_count = F.col("count")
    quality_counts = (
        log.groupBy(*dedup_columns)
        .count()
        .select(
            "event_ts",
            row_count.alias("events"),
            F.when(~has_required_fields(), row_count).alias("unusable"),
            F.when(has_unknown_type(), row_count).alias("unknown_type"),
            (row_count - 1).alias("repeated"),
        )
    )
    running_max_ts = RunningAggregate("latest_logged", ("user_id",), "max", "event_ts")
    out_of_order_events = (
        with_running_aggregates(usable_events(log), ["event_seq"], [running_max_ts])
        .filter("event_ts < latest_logged")
        .selectExpr("event_ts", "1 AS out_of_order")
    )
    metrics = union_all([quality_counts, out_of_order_events])
    day = F.coalesce(utc_date("event_ts").cast("string"), F.lit("unknown"))
    return metrics.groupBy(day.alias("event_day")).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics.columns[1:])
    )


def entity_counts(events: DataFrame) -> DataFrame:
    """Estimate daily active and cumulative distinct entities per UTC day and entity kind."""
    sketches_sql = ", ".join(
        f"struct('{kind}' AS kind, hll_sketch_agg(xxhash64({', '.join(keys)}), "
        f"{_DISTINCT_SKETCH_BITS}) AS sketch)"
        for kind, keys in ENTITY_KEYS.items()
    )
    # Window partitions stay small: the input has one row per calendar day and kind.
    cumulative_window = Window.partitionBy("kind").orderBy("event_date")
    return (
        events.groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.count("*").alias("events"), F.expr(f"array({sketches_sql}) AS sketches"))
        .select("event_date", "events", F.inline("sketches"))
        .select(
            "event_date",
            "kind",
            "events",
            F.hll_sketch_estimate("sketch").alias("active_estimate"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("total_estimate"),
        )
    )


def find_hot_keys(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find users and items with at least ``min_share`` of all events, using frequent-item sketches.

    Both the counts and the reporting threshold are accurate to within ``tolerance`` of all events.
    The log is scanned once and only sketches are shuffled.
    """
    # A sketch tracking n items has an error below 3 / n of the total, here half the tolerance.
    max_items_tracked = ceil(6 / tolerance)
    max_hot_keys = ceil(1 / (min_share - tolerance))
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_hot_keys})"
    return (
        events.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("events"),
            F.expr(f"approx_top_k_accumulate(user_id, {max_items_tracked}) AS users"),
            F.expr(f"approx_top_k_accumulate(item_id, {max_items_tracked}) AS items"),
        )
        .selectExpr(
            "events", "stack(2, 'user', users, 'item', items) AS (kind, sketch)"
        )
        .groupBy("kind")
        .agg(F.sum("events").alias("events"), F.expr(top_k_sql).alias("heaviest"))
        .select("events", "kind", F.inline("heaviest"))
        .filter(F.col("count") >= (min_share - tolerance / 2) * F.col("events"))
        .selectExpr("kind", "item AS entity_id", "count AS count_estimate")
    )


def feature_quantiles(
    examples: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per split and history feature, accurate to ``rank_error`` in rank."""
    quantiles_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    profiles_sql = ", ".join(
        f"struct('{name}' AS feature, "
        f"percentile_approx(double({name}), {quantiles_sql}, {ceil(1 / rank_error)}) AS estimate)"
        for name in HISTORY_FEATURES
    )
    return (
        examples.groupBy("split")
        .agg(
            F.count("*").alias("examples"), F.expr(f"array({profiles_sql}) AS profiles")
        )
        .select(
            "split",
            "examples",
            F.lit(list(percentiles)).alias("pct"),
            F.inline("profiles"),
        )
        .select(
            "split", "feature", "examples", F.inline(F.arrays_zip("pct", "estimate"))
        )
        .select("split", "feature", "pct", "examples", "estimate")
    )


def message_lateness(validated_messages: DataFrame) -> DataFrame:
    """Report missing offsets, rejected messages and valid events' arrival delay per topic partition.

    A late event moves the live last-event time backwards; a future-dated one pins recency at 0.
    """
    delay = F.when(F.isnull("error"), seconds_between("event_ts", "received_ts"))
    return validated_messages.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.expr("max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets"),
        F.count("error").alias("rejected"),
        F.count_if(delay < 0).alias("from_the_future"),
        *(
            F.count_if(delay > threshold).alias(name)
            for name, threshold in _LATENESS_THRESHOLDS_SECONDS.items()
        ),
        F.max(delay).alias("max_delay_sec"),
    )
