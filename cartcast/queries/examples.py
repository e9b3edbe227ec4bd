"""Queries for history features, labels and the training set."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import examples, profiling
from cartcast.operators.history import with_history, with_next_purchase
from cartcast.plans import training_set
from cartcast.queries import inputs
from cartcast.schemas import HISTORY_FEATURES, PAIR_KEYS
from cartcast.scratch import create_scratch_folder
from cartcast.sources.dataset import read_table


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user, item and pair count and recency features as of just before each event."""
    history_df = with_history(inputs.events(spark, data_dir))
    return history_df.select(
        "event_seq", *PAIR_KEYS, "event_type", "event_ts", *HISTORY_FEATURES
    )


def next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each event's next purchase for the same user and item, and the time to that purchase."""
    next_purchase_df = with_next_purchase(inputs.events(spark, data_dir))
    return next_purchase_df.select(
        "event_seq", *PAIR_KEYS, "next_purchase_ts", "seconds_to_purchase"
    )


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an example with features, a label and a time-based split for each view and add-to-cart."""
    return inputs.examples(spark, data_dir).select(*examples.EXAMPLE_COLUMNS)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size and positive rate, and the class weight that training will use."""
    return examples.split_summary(
        examples.example_labels(inputs.events(spark, data_dir))
    )


def label_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positive rate for label horizons ranging from one hour to one week."""
    return examples.horizon_sweep(inputs.events(spark, data_dir))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, val and test splits, downsampling train to ten negatives per positive."""
    output = create_scratch_folder(spark, "training-set")
    store = training_set.build_training_set(inputs.events(spark, data_dir), output)
    return training_set.read_splits(store, *examples.SPLITS)


def backfill_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored examples with late-arriving data and return those that changed."""
    output = create_scratch_folder(spark, "examples")
    training_set.store_examples(inputs.events(spark, data_dir), output)
    lines = read_table(spark, data_dir, "event_csv_lines")
    return training_set.backfill_examples(lines, output).read("corrections")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the six history features for each split."""
    return profiling.feature_quantiles(inputs.examples(spark, data_dir))
