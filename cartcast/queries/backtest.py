"""Backtests of retrieval and ranking against purchases from the most recent weeks."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import backtest
from cartcast.operators.backtest import DEFAULT_KS, Backtest, last_period
from cartcast.operators.events import append_events
from cartcast.plans import evaluation
from cartcast.queries import inputs
from cartcast.scratch import create_scratch_folder

_LIST_SIZE = max(DEFAULT_KS)
_POOL_TOP_KS = (5, 10, 20, 100)
_MEAN_METRICS = ("precision_at_k", "recall_at_k", "hit_rate_at_k", "map_at_k")


def evaluation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest week after validating that it has prior history and contains purchases."""
    events = inputs.events(spark, data_dir)
    period = last_period(events)
    backtest.check_period(events, period)
    return backtest.describe_period(events, period)


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct items that each user purchased during the backtest week."""
    events = inputs.events(spark, data_dir)
    return backtest.ground_truth(events, last_period(events))


def backtest_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the top 20 items for each buyer in the backtest week, as of the week's start."""
    return _production_rankings(spark, data_dir).select(*evaluation.RANKING_COLUMNS)


def ranking_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for each buyer at k = 5, 10 and 20."""
    return backtest.per_list_metrics(
        _production_rankings(spark, data_dir), ["user_id"], DEFAULT_KS
    )


def evaluate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the production recommender's precision, recall, hit rate and MAP at k = 5, 10 and 20."""
    store = evaluation.evaluate_recommender(
        inputs.events(spark, data_dir),
        inputs.production_model(spark, data_dir),
        create_scratch_folder(spark, "backtest"),
    )
    return store.read("metrics").select(
        "k",
        *_MEAN_METRICS,
        "users_evaluated",
        "window_start",
        "window_end",
        "pool_limit"
    )


def backtest_neighbour_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate pools with and without co-occurring items on the stored test week, after
    appending the delivered files to the event log."""
    splits, delivered_df, model = inputs.load_in_parallel(
        spark,
        data_dir,
        inputs.training_set,
        inputs.delivered_events,
        inputs.production_model,
    )
    log = append_events(inputs.events(spark, data_dir), delivered_df)
    store = evaluation.evaluate_neighbours(
        log, splits, model, create_scratch_folder(spark, "backtest")
    )
    return store.read("metrics").select(
        "retrieval",
        "k",
        "window_start",
        "window_end",
        "users_evaluated",
        "pool_recall",
        *_MEAN_METRICS
    )


def retrieval_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure candidate recall at several pool sizes, which is the upper bound for any ranker."""
    return backtest.retrieval_recall(
        _prepare_last_week_backtest(spark, data_dir, max(_POOL_TOP_KS)), _POOL_TOP_KS
    )


def compare_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each stored model against pool order and popularity, for known and cold-start users."""
    models = inputs.stored_models(spark, data_dir)
    comparison_df = backtest.compare_rankers(
        _prepare_last_week_backtest(spark, data_dir, _LIST_SIZE), models
    )
    return comparison_df.withColumnRenamed("users_evaluated", "users")


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest at four weekly cutoffs to assess the stability of its metrics."""
    events = inputs.events(spark, data_dir)
    weekly_backtest = Backtest.prepare(
        events, backtest.rolling_periods(events), _LIST_SIZE
    )
    rankings = weekly_backtest.rankings(
        inputs.production_model(spark, data_dir), _LIST_SIZE
    )
    metrics = backtest.mean_metrics(rankings, ["as_of"], DEFAULT_KS)
    return metrics.withColumnRenamed("as_of", "cutoff_ts")


def _prepare_last_week_backtest(
    spark: SparkSession, data_dir: str, top_k: int
) -> Backtest:
    events = inputs.events(spark, data_dir)
    return Backtest.prepare(events, [last_period(events)], top_k)


def _production_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    model = inputs.production_model(spark, data_dir)
    return _prepare_last_week_backtest(spark, data_dir, _LIST_SIZE).rankings(
        model, _LIST_SIZE
    )
