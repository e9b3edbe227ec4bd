"""General helpers for building expressions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a literal of any nested type, sent to the JVM as one JSON string regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of driver-side rows, such as a job's decisions."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so that downstream filters reuse their values.

    Predicate pushdown inlines projected expressions into the filter, which would parse a string
    once per condition. Spark does not push filters on a generator's output below the generator.
    """
    return F.inline(F.array(F.struct(*alias_columns(columns))))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    (name, condition), *rest = conditions.items()
    case_expr = F.when(condition, name)
    for name, condition in rest:
        case_expr = case_expr.when(condition, name)
    return case_expr


def is_in_longs(expression: str, values: Iterable[int]) -> Column:
    """Build an IN predicate over 64-bit integers, sent to the JVM as a single SQL string."""
    in_list = ", ".join(f"{value}L" for value in values)
    return F.expr(f"{expression} IN ({in_list})" if in_list else "false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
