"""Request validation. Invalid requests are flagged with an ``error`` instead of failing the batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import with_pushdown_barrier, first_true_name
from cartcast.functions.text import parse_integer, strip_whitespace
from cartcast.operators.retrieval import DEFAULT_TOP_K
from cartcast.schemas import HISTORY_FEATURES

MAX_TOP_K = 100
MAX_CANDIDATES = 1_000

# The mode for requests that do not supply a candidate list.
GENERATED_MODE = "generated_recent_and_popular"


def validate_predict_requests(requests: DataFrame) -> DataFrame:
    """Default ``is_addtocart`` to 0, and set ``error`` if it is neither 0 nor 1."""
    return requests.fillna({"is_addtocart": 0}).withColumn(
        "error",
        first_true_name({"bad_is_addtocart": F.expr("is_addtocart NOT IN (0, 1)")}),
    )


def validate_recommend_requests(requests: DataFrame) -> DataFrame:
    """Fill in defaults, then set ``error`` for invalid requests and ``request_mode`` for valid ones."""
    has_null_feature = " OR ".join(f"c.{name} IS NULL" for name in HISTORY_FEATURES)
    error_conditions = {
        "bad_top_k": f"top_k NOT BETWEEN 1 AND {MAX_TOP_K}",
        "bad_is_addtocart": "is_addtocart NOT IN (0, 1)",
        "bad_item_ids": f"""array_size(candidate_item_ids) NOT BETWEEN 1 AND {MAX_CANDIDATES}
            OR exists(candidate_item_ids, item -> item IS NULL)""",
        "bad_candidates": f"""array_size(candidates) NOT BETWEEN 1 AND {MAX_CANDIDATES}
            OR exists(candidates, c -> c.item_id IS NULL OR c.is_addtocart NOT IN (0, 1))""",
        "both_lists": "candidate_item_ids IS NOT NULL AND candidates IS NOT NULL",
        "no_user": "user_id IS NULL AND candidate_item_ids IS NULL AND candidates IS NULL",
        "missing_features": f"""user_id IS NULL
            AND (candidates IS NULL OR exists(candidates, c -> {has_null_feature}))""",
    }
    mode_sql = f"""CASE WHEN error IS NOT NULL THEN NULL
                    WHEN candidate_item_ids IS NOT NULL THEN 'candidate_item_ids'
                    WHEN candidates IS NOT NULL THEN 'candidates'
                    ELSE '{GENERATED_MODE}' END"""
    return (
        requests.fillna({"top_k": DEFAULT_TOP_K, "is_addtocart": 0})
        .withColumn(
            "error",
            first_true_name(
                {name: F.expr(rule) for name, rule in error_conditions.items()}
            ),
        )
        .withColumn("request_mode", F.expr(mode_sql))
    )


def parse_candidate_text(forms: DataFrame) -> DataFrame:
    """Parse comma-separated ``candidate_text`` into ``item_ids``, setting ``error`` on failure.

    Tokens are trimmed and empty ones are dropped; order and duplicates are preserved.
    """
    tokens = F.transform(
        F.split(F.coalesce("candidate_text", F.lit("")), ","), strip_whitespace
    )
    parsed_ids = F.transform(F.filter(tokens, lambda token: token != ""), parse_integer)
    error = first_true_name(
        {
            "not_an_integer": F.expr("exists(item_ids, item -> item IS NULL)"),
            "empty": F.expr("size(item_ids) = 0"),
        }
    )
    return (
        forms.select("*", with_pushdown_barrier(item_ids=parsed_ids))
        .withColumn("error", error)
        .withColumn("item_ids", F.expr("if(error IS NULL, item_ids, NULL)"))
        .drop("candidate_text")
    )
