"""Tests for the physical plan properties the jobs need to scale: shuffles, scans and pushdown."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cartcast.plans.event_log import preprocess
from cartcast.queries import (
    backtest,
    examples,
    features,
    monitoring,
    retrieval,
    serving,
)
from cartcast.sources.csv_files import read_csv_lines
from tests.builders import make_csv_lines, random_events


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        return plan

    return explain


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (examples.next_purchase, 1),
        (examples.labeled_examples, 2),
        (features.point_in_time_features, 2),
        (features.read_online_features, 0),
    ],
)
def test_window_functions_share_shuffles(spark, small_data, plan_of, query, shuffles):
    plan = plan_of(query(spark, small_data))
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == shuffles


def test_labeling_adds_no_extra_sort(spark, small_data, plan_of):
    assert plan_of(examples.labeled_examples(spark, small_data)).count("Sort [") == 3


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_data, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    popular_items_plan = plan_of(retrieval.rank_popular_items(spark, small_data))
    assert (
        "GreaterThanOrEqual(event_ts" in popular_items_plan
        and "transaction_id" not in popular_items_plan
    )
    error_rates_plan = plan_of(monitoring.request_error_rates(spark, small_data))
    assert (
        "EqualTo(http_method,POST)" in error_rates_plan
        and "probas" not in error_rates_plan
    )


@pytest.fixture
def plans_run(spark, as_on_a_cluster, configure, monkeypatch):
    """Capture the physical plan of each subsequent action, as planned for a large input."""
    configure("spark.sql.maxMetadataStringLength", 1_000)
    plans, df_class = [], type(spark.range(0))

    def patch_action(cls, action, get_df):
        def wrapper(self, *args, original=getattr(cls, action), **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in "collect", "count", "toArrow":
        patch_action(df_class, action, lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


def count_full_scans(plans, table):
    """Count the scans of a table that have no pushed-down lower bound on event_ts."""
    scans = re.findall(rf"FileScan .*/{table}\.parquet.*", "\n".join(plans))
    return sum("GreaterThanOrEqual(event_ts" not in scan for scan in scans)


@pytest.mark.parametrize(
    "query, scans",
    [
        (serving.recommend_top_k, 2),
        (serving.recommend_all_users, 3),
        (backtest.evaluate_recommender, 3),
    ],
)
def test_candidate_ranking_avoids_shuffle_and_limits_full_scans(
    spark, small_data, plans_run, query, scans
):
    query(spark, small_data)
    (ranking_plan,) = (plan for plan in plans_run if "MapInArrow" in plan)
    after_explode, before_explode = ranking_plan.split("MapInArrow", 1)[1].split(
        "Generate posexplode", 1
    )
    assert "Exchange" not in after_explode
    assert query is serving.recommend_top_k or re.search(
        "WindowGroupLimit.*Partial", before_explode
    )
    assert count_full_scans(plans_run, "event_log") == scans


def test_csv_text_is_parsed_once_and_never_shuffled(spark, tmp_path, plans_run):
    (tmp_path / "events.csv").write_text(
        "\n".join(make_csv_lines(random_events(50, seed=1)))
    )
    preprocess(read_csv_lines(spark, str(tmp_path / "events.csv")), tmp_path / "log")
    (read_plan,) = (plan for plan in plans_run if "FileScan text" in plan)
    (parse_plan,) = (plan for plan in plans_run if "timestamp_millis" in plan)
    assert "Exchange" not in read_plan + parse_plan.split("FileScan", 1)[0]
