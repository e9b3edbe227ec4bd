"""Model persistence: one row per tree, as a standalone table or in a store with settings and metrics."""

from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.operators.scoring import TreeModel
from cartcast.schemas import FEATURES, MODEL_TREES_SCHEMA
from cartcast.sources.store import TableChange, Replace, Store

# Loaded models are shipped to every executor. This limit allows four models with 600 full trees
# of depth 10, about 200 MB in total.
MAX_LOADED_NODES = 5_000_000


def load_models(trees: DataFrame) -> dict[str, TreeModel]:
    """Load all models from a tree table, keyed by name."""
    node_count = trees.selectExpr("sum(size(nodes))").first()[0]
    if node_count is None:
        raise InputError("There is no stored model")
    if node_count > MAX_LOADED_NODES:
        raise InputError(
            f"The models have {node_count} nodes; at most {MAX_LOADED_NODES} are loaded"
        )
    table = trees.toArrow().sort_by("tree_id")
    models = {}
    for name in sorted(set(table["model_name"].to_pylist())):
        model_trees = table.filter(pc.field("model_name") == name)
        models[name] = TreeModel(name, model_trees["nodes"].combine_chunks())
    return models


def load_model(trees: DataFrame, name: str) -> TreeModel:
    """Load the model called ``name`` from a tree table."""
    try:
        return load_models(trees.filter(F.col("model_name") == name))[name]
    except InputError as error:
        raise InputError(f"Cannot load model '{name}': {error}") from error


def model_to_tree_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Convert a model to a DataFrame with one row per tree."""
    tree_count = len(model.trees)
    columns = {
        "tree_id": range(tree_count),
        "model_name": [model.name] * tree_count,
        "nodes": model.trees,
    }
    return spark.createDataFrame(pa.table(columns), MODEL_TREES_SCHEMA).coalesce(1)


def save_model(
    store: Store, model: TreeModel, *changes: TableChange, **notes: Any
) -> Store:
    """Commit the model and its feature order, along with any additional table changes and notes.

    The ``tested_until`` note records the end of the model's test week, if known.
    """
    trees = Replace("trees", model_to_tree_table(store.spark, model))
    notes = {"tested_until": None} | notes
    return store.commit(
        trees, *changes, model_name=model.name, features=list(FEATURES), **notes
    )


def load_saved_model(store: Store) -> TreeModel:
    """Load the model committed by ``save_model``."""
    if "trees" not in store:
        raise InputError(f"There is no stored model at {store.path}")
    return load_model(store.read("trees"), store.notes["model_name"])
