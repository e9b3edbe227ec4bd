"""Training examples: labeling, time-based splits, downsampling and late-event corrections."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import alias_columns
from cartcast.functions.events import cart_flag, is_example
from cartcast.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_micros,
    timestamp_literal,
    seconds_between,
)
from cartcast.operators.entities import snapshots
from cartcast.operators.events import latest_time
from cartcast.operators.features import with_state
from cartcast.operators.history import (
    feature_columns,
    with_history,
    with_history_as_of,
    with_next_purchase,
)
from cartcast.operators.sampling import exact_sample
from cartcast.schemas import (
    COUNT_FEATURES,
    FEATURES,
    HISTORY_FEATURES,
    NO_HISTORY_SENTINEL,
    PAIR_KEYS,
    RECENCY_FEATURES,
)
from cartcast.scratch import materialize

SPLITS = ("train", "val", "test")
EXAMPLE_COLUMNS = (
    "event_seq",
    *PAIR_KEYS,
    "event_type",
    "event_ts",
    "split",
    "label",
    *FEATURES,
)

# Fraction and approximate maximum count of the oldest late events, which are matched by key.
_OUTLIER_FRACTION = 0.01
_MAX_OUTLIERS = 500_000


@dataclass(frozen=True)
class ExampleSettings:
    """Settings for building a training set from events."""

    horizon_hours: float = 24.0
    val_days: float = 7.0
    test_days: float = 7.0
    negatives_per_positive: int = 10
    seed: int = 42


def purchase_label(horizon_hours: float) -> Column:
    """Return 1 if the next purchase is strictly after the event and within the horizon, else 0.

    Only the next purchase is checked, so one with the event's own timestamp masks any later one.
    """
    delay = F.col("seconds_to_purchase")
    return F.when(
        (delay > 0) & (delay <= horizon_hours * SECONDS_PER_HOUR), 1
    ).otherwise(0)


def latest_example(events: DataFrame) -> datetime | None:
    """Return the time of the latest view or add-to-cart, which anchors the split boundaries."""
    return latest_time(events.filter(is_example()))


def labeled_examples(
    events: DataFrame,
    settings: ExampleSettings = ExampleSettings(),
    end_time: datetime | None = None,
) -> DataFrame:
    """Return each view and add-to-cart with its features, label, split and ``seconds_to_purchase``.

    Other event types count as history. A label's horizon may cross its split boundary. Pass the
    result of ``latest_example`` as ``end_time`` to avoid recomputing it.
    """
    examples = _label_and_split(
        with_history(events), end_time or latest_example(events), settings
    )
    return examples.select(*EXAMPLE_COLUMNS, "seconds_to_purchase")


def holdout_examples(
    events: DataFrame, settings: ExampleSettings = ExampleSettings()
) -> DataFrame:
    """Return the val and test rows of ``labeled_examples``.

    Only the holdout period is sorted and windowed. Earlier events are joined as per-entity totals.
    """
    end_time = latest_example(events)
    start_time = end_time and end_time - timedelta(
        days=settings.val_days + settings.test_days
    )
    is_holdout = F.col("event_ts") >= timestamp_literal(start_time)
    holdout = _label_and_split(
        with_history(events.filter(is_holdout)), end_time, settings
    )
    enriched = with_state(holdout, earlier=snapshots(events.filter(~is_holdout)))
    earlier_features = feature_columns(
        "earlier_{kind}_count", "earlier_{kind}_last", "event_ts"
    )
    return enriched.withColumns(_merge_features(earlier_features)).select(
        *EXAMPLE_COLUMNS
    )


def example_labels(
    events: DataFrame, settings: ExampleSettings = ExampleSettings()
) -> DataFrame:
    """Compute ``labeled_examples`` without the history features, in a single shuffle."""
    return _label_and_split(
        with_next_purchase(events), latest_example(events), settings
    )


def downsample_negatives(
    train: DataFrame,
    settings: ExampleSettings = ExampleSettings(),
    positive_count: int | None = None,
) -> DataFrame:
    """Keep all positives and a seeded sample with an exact number of negatives per positive.

    If there are no positives, no rows are dropped. ``train`` is scanned several times, plus once
    more if ``positive_count`` is not given.
    """
    if positive_count is None:
        positive_count = train.filter("label = 1").count()
    if not positive_count:
        return train
    sample_size = positive_count * settings.negatives_per_positive
    is_sampled = exact_sample(
        train.filter("label = 0"), "event_seq", sample_size, settings.seed
    )
    return train.filter((F.col("label") == 1) | is_sampled)


def class_weight(positives: Column, negatives: Column) -> Column:
    """Return the positive-class weight that balances the labels, floored at 1 (a negative's weight)."""
    return F.greatest(negatives / F.greatest(positives, F.lit(1)), F.lit(1.0))


def split_summary(
    examples: DataFrame, settings: ExampleSettings = ExampleSettings()
) -> DataFrame:
    """Given unsampled examples, report split sizes before and after downsampling, and train's class weight."""
    total = F.col("examples")
    positives = F.col("positives")
    kept_rows = F.col("kept_rows")
    is_train = F.col("split") == "train"
    downsampled_size = F.least(total, positives * (1 + settings.negatives_per_positive))
    return (
        examples.groupBy("split")
        .agg(F.count("*").alias("examples"), F.sum("label").alias("positives"))
        .withColumn(
            "kept_rows",
            F.when(is_train & (positives > 0), downsampled_size).otherwise(total),
        )
        .withColumn("pos_rate", positives / kept_rows)
        .withColumn(
            "class_weight",
            F.when(is_train, class_weight(positives, kept_rows - positives)),
        )
    )


def horizon_sweep(
    events: DataFrame,
    horizons_hours: Sequence[int] = (1, 6, 24, 72, 168),
    settings: ExampleSettings = ExampleSettings(),
) -> DataFrame:
    """Report the positive rate and the count of right-censored labels per split and horizon."""
    observed_seconds = seconds_between(
        "event_ts", timestamp_literal(latest_time(events))
    )
    has_no_purchase = F.isnull("seconds_to_purchase")
    per_horizon = [
        F.struct(
            F.lit(hours).alias("horizon_hours"),
            F.count("*").alias("examples"),
            F.sum(purchase_label(hours)).alias("positives"),
            F.avg(purchase_label(hours)).alias("pos_rate"),
            F.count_if(
                has_no_purchase & (observed_seconds < hours * SECONDS_PER_HOUR)
            ).alias("cut_short"),
        )
        for hours in horizons_hours
    ]
    by_split = example_labels(events, settings).groupBy("split")
    return by_split.agg(F.array(*per_horizon).alias("sweep")).select(
        "split", F.inline("sweep")
    )


def apply_late_events(
    examples: DataFrame, late_events: DataFrame, horizon_hours: float
) -> DataFrame:
    """Return the examples affected by late events, with updated and ``previous`` values.

    Counts are additive, and recency and time to purchase can only decrease, so the update is
    incremental and does not re-read the event log. On timestamp ties, late events sort last.
    Purchases beyond the horizon cannot change a label and are not recorded.
    """
    horizon_seconds = horizon_hours * SECONDS_PER_HOUR
    updated_columns = ("label", *HISTORY_FEATURES, "seconds_to_purchase")
    candidates = (
        _filter_affected_examples(examples, late_events, horizon_seconds)
        .withColumn("previous", F.struct(*updated_columns))
        .drop(*updated_columns)
    )

    old_delay = F.col("previous.seconds_to_purchase")
    new_delay = seconds_between("event_ts", "next_purchase_ts")
    has_earlier_purchase = (new_delay <= horizon_seconds) & (
        old_delay.isNull() | (new_delay < old_delay)
    )
    delay = F.when(has_earlier_purchase, new_delay).otherwise(old_delay)
    features = _merge_features(
        {name: F.col(f"previous.{name}") for name in HISTORY_FEATURES}
    )
    return (
        with_history_as_of(candidates, late_events, clock="event_ts")
        .filter((F.greatest(*COUNT_FEATURES.values()) > 0) | has_earlier_purchase)
        .select(
            *candidates.columns,
            *alias_columns(features),
            delay.alias("seconds_to_purchase"),
        )
        .withColumn("label", purchase_label(horizon_hours))
        .select(*examples.columns, "previous")
    )


def _filter_affected_examples(
    examples: DataFrame, late_events: DataFrame, horizon_seconds: float
) -> DataFrame:
    """Keep the examples recent enough to be affected by late events, without shuffling them.

    The oldest late events are treated as outliers that extend the lookback only for their own user
    and item, so a single bad timestamp does not force reprocessing of the full history.
    """
    fraction = min(_OUTLIER_FRACTION, _MAX_OUTLIERS / max(late_events.count(), 1))
    quantile = F.percentile_approx(
        F.unix_micros("event_ts"), fraction, round(20 / fraction)
    )
    outlier_cutoff = timestamp_literal(
        from_micros(late_events.select(quantile).first()[0])
    )
    outliers = materialize(late_events.filter(F.col("event_ts") < outlier_cutoff))
    joined = examples
    for key in PAIR_KEYS:
        start_times = outliers.groupBy(key).agg(F.min("event_ts").alias(f"{key}_start"))
        joined = joined.join(F.broadcast(start_times), key, "left")
    start_time = F.least(outlier_cutoff, *(f"{key}_start" for key in PAIR_KEYS))
    return joined.filter(
        seconds_between("event_ts", start_time) <= horizon_seconds
    ).select(*examples.columns)


def _merge_features(other: Mapping[str, Column]) -> dict[str, Column]:
    """Merge the row's history features with ``other``, computed from a disjoint set of events."""

    def min_recency(*recencies: Column) -> Column:
        valid_recencies = (
            F.when(recency != NO_HISTORY_SENTINEL, recency) for recency in recencies
        )
        return F.coalesce(F.least(*valid_recencies), F.lit(NO_HISTORY_SENTINEL))

    counts = {name: F.col(name) + other[name] for name in COUNT_FEATURES.values()}
    return counts | {
        n: min_recency(F.col(n), other[n]) for n in RECENCY_FEATURES.values()
    }


def _label_and_split(
    df: DataFrame, end_time: datetime | None, settings: ExampleSettings
) -> DataFrame:
    """Filter to example events, label them and assign splits by their age at ``end_time``."""
    age = seconds_between("event_ts", timestamp_literal(end_time))
    split = (
        F.when(age <= settings.test_days * SECONDS_PER_DAY, "test")
        .when(age <= (settings.test_days + settings.val_days) * SECONDS_PER_DAY, "val")
        .otherwise("train")
    )
    label = purchase_label(settings.horizon_hours)
    return df.filter(is_example()).withColumns(
        {"split": split, "label": label, "is_addtocart": cart_flag()}
    )
