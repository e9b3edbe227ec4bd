"""End-to-end CLI tests, from CSV ingestion to serving recommendations."""

import json

import pyarrow.parquet as pq
import pytest

from cartcast import cli, schemas
from tests.builders import make_arrow_table, at, make_csv_lines, random_events


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with @ expanded to tmp_path; return its JSON report, or stderr on failure."""

    def run_command(command, status=0):
        assert cli.main(command.replace("@", f"{tmp_path}/").split(), spark) == status
        captured = capsys.readouterr()
        return captured.err if status else json.loads(captured.out)

    return run_command


def test_pipeline_from_csv_to_recommendations(run, tmp_path):
    (tmp_path / "events.csv").write_text(
        "\n".join(make_csv_lines(random_events(300, seed=1)))
    )
    pq.write_table(
        make_arrow_table([(1, at(0), 1, 3)], schemas.RECOMMEND_REQUESTS_SCHEMA),
        tmp_path / "asked",
    )

    assert run("preprocess --csv @events.csv --output @log")["rows"]["events"] == 300
    splits_report = run("training-set --log @log --output @splits --horizon-hours 48")
    assert splits_report["settings"]["horizon_hours"] == 48
    train_report = run(
        "train --training-set @splits --output @model --n-trees 1 --max-depth 2"
    )
    assert train_report["features"] == list(schemas.FEATURES)

    promote_cmd = "promote --model @model --registry @service/registry"
    assert "promotion needs at least 1.5" in run(
        f"{promote_cmd} --minimum 1.5", status=1
    )
    assert run(promote_cmd)["decision"]["passed"]

    run("snapshots --log @log --output @service/snapshots")
    assert run("index --log @log --output @service/index --gzip")["users_indexed"] == 12
    run("publish --log @log --topic @topic --output @unsent")
    assert run("live-state --topic @topic --service @service")["rows"]["user"] == 12
    assert run("land --topic @topic --output @landed")["rows"]["rejected"] == 0
    recommend_cmd = "recommend --requests @asked --service @service --output @answers"
    recommend_report = run(f"{recommend_cmd} --threshold 0.3")
    assert recommend_report["rows"] == {"ranked": 3, "failed": 0}
    assert set(pq.read_table(tmp_path / "answers/ranked")["threshold"].to_pylist()) == {
        0.3
    }


@pytest.mark.parametrize(
    "job, table", [("dashboard", "series"), ("serving-metrics", "windows")]
)
def test_monitoring_counts_positives_using_threshold_option(run, tmp_path, job, table):
    request_row = (1, at(0), "/recommend", "POST", 200, 0.1, 1, 1, [0.1, 0.3, 0.4])
    pq.write_table(
        make_arrow_table([request_row], schemas.REQUEST_LOG_SCHEMA), tmp_path / "calls"
    )
    run(f"{job} --request-log @calls --output @figures --threshold 0.3")
    assert set(
        pq.read_table(tmp_path / "figures" / table)["positive_pct"].to_pylist()
    ) == {200}


@pytest.mark.parametrize("name, options", [(job[0], job[2]) for job in cli._COMMANDS])
def test_every_command_reports_missing_input_path(run, name, options):
    required = [option for option in options if "default" not in cli._OPTIONS[option]]
    arguments = " ".join(f"--{option} @absent/{option}" for option in required)
    assert "absent/" in run(f"{name} {arguments}", status=1)


def test_query_command_runs_query_by_name(run, small_data):
    options = f"--data-dir {small_data} --output @result"
    assert run(f"query --name retrieval.frequent_items {options}")["rows"] == {
        "result": 20
    }
    assert "no query called" in run(f"query --name nowhere.nothing {options}", status=1)
