"""Builders for small test inputs. All IDs, events and messages are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast import schemas
from cartcast.operators.scoring import TreeModel
from cartcast.schemas import FEATURES, HISTORY_FEATURES

SECONDS_PER_DAY = 86_400
START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
CSV_HEADER = "timestamp,visitorid,event,itemid,transactionid"
MANUAL_FEATURES = dict.fromkeys(HISTORY_FEATURES, 7.0)

# (user, item, event type, seconds after START_TIME), in log order.
SAMPLE_EVENTS = [
    (1, 101, "view", 0),
    (1, 101, "addtocart", 60.5),
    (2, 101, "view", 120),
    (1, 102, "favorite", 180),
    (1, 101, "transaction", 86_400),
    (2, 101, "transaction", 86_521),
    (3, 103, "view", 90_000),
    (3, 103, "transaction", 90_000),
    (3, 103, "transaction", 90_060),
    (1, 102, "view", 100_000),
]

_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_value": pa.float64(),
    }
)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_input_file(input_dir: Path, table: pa.Table) -> Path:
    """Write a Parquet file atomically; streams ignore the underscore-prefixed temporary file."""
    input_dir.mkdir(exist_ok=True)
    target = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(table, input_dir / "_incoming")
    return (input_dir / "_incoming").rename(target)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to a tuple of ``columns``, or to a scalar for a single column."""
    rows = collect_rows(df, key, *columns)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def event_log(spark: SparkSession, events: list[tuple]) -> DataFrame:
    rows = [
        (seq, *event[:3], at(event[3])) for seq, event in enumerate(events, start=1)
    ]
    return make_df(spark, rows, schemas.EVENT_LOG_SCHEMA)


def random_events(count: int, seed: int, days: int = 30) -> list[tuple]:
    """Generate events with coarse timestamps to force ties. User 1 and item 1 each get ~35%."""
    rng = random.Random(seed)
    event_types = ["view"] * 5 + [
        "addtocart",
        "transaction",
        "transaction",
        "favorite",
        "View",
    ]
    return [
        (
            1 if rng.random() < 0.35 else rng.randint(2, 12),
            1 if rng.random() < 0.35 else rng.randint(2, 15),
            rng.choice(event_types),
            rng.randrange(days * 4) * SECONDS_PER_DAY // 4,
        )
        for _ in range(count)
    ]


def make_csv_lines(events: list[tuple]) -> list[str]:
    lines = (
        f"{round(at(t).timestamp() * 1000)},{u},{kind},{i}," for u, i, kind, t in events
    )
    return [CSV_HEADER, *lines]


def make_csv_lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    return make_df(spark, rows, schemas.CSV_LINES_SCHEMA)


def payload(user=1, item=101, kind="view", seconds=0, **overrides) -> bytes:
    event = {"user_id": user, "item_id": item, "event_type": kind}
    return json.dumps(
        {**event, "event_ts": at(seconds).isoformat(), **overrides}
    ).encode()


def make_tree_model(trees: list[list[dict]], name: str = "baseline") -> TreeModel:
    return TreeModel(name, pa.array(trees, pa.list_(_NODE_TYPE)))


def make_stump(
    feature: str, threshold: float, left_value: float, right_value: float
) -> list[dict]:
    split = {
        "feature": feature,
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
    }
    return [split, {"leaf_value": left_value}, {"leaf_value": right_value}]


def random_tree(rng: random.Random, depth: int) -> list[dict]:
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf_value": rng.uniform(-0.2, 0.2)})
        if remaining_depth and rng.random() < 0.9:
            nodes[node_index] = {
                "feature": rng.choice(FEATURES),
                "threshold": float(
                    rng.choice([0, 1, 2, 5, 20, SECONDS_PER_DAY, 5 * SECONDS_PER_DAY])
                ),
                "left_node": build_subtree(remaining_depth - 1),
                "right_node": build_subtree(remaining_depth - 1),
            }
        return node_index

    build_subtree(depth)
    return nodes


def reference_margin(trees: list[list[dict]], features: dict) -> float:
    total = 0.0
    for nodes in trees:
        node = nodes[0]
        while "feature" in node:
            below_threshold = features[node["feature"]] < node["threshold"]
            node = nodes[node["left_node" if below_threshold else "right_node"]]
        total += node["leaf_value"]
    return total


def logistic(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))
