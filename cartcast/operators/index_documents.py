"""Serialize and parse the candidate index as self-contained JSON documents.

    {"artifact_version": 1, "candidate_pool_multiplier": 10, "min_candidate_pool_size": 50,
     "popular_items": [9, 4], "user_recent_items": [{"item_ids": [4, 2], "user_id": 7}]}

``user_recent_items`` may also be an object mapping user ids to items: ``{"7": [4, 2]}``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import (
    with_pushdown_barrier,
    first_true_name,
    bind_once,
    typed_literal,
)
from cartcast.functions.text import STRICT_JSON, parse_integer, parse_json_object
from cartcast.operators.retrieval import (
    DEFAULT_TOP_K,
    CandidateIndex,
    IndexSettings,
    candidate_pool,
    pool_limit,
)
from cartcast.operators.skew import Lookup, repartition_small_input, with_file_lookup
from cartcast.scratch import materialize

FORMAT_VERSION = 1

_SHARED_FIELDS = (
    "artifact_version bigint, candidate_pool_multiplier bigint, min_candidate_pool_size bigint, "
    "popular_items array<bigint>"
)
_USERS_AS_LIST = "array<struct<user_id bigint, item_ids array<bigint>>>"
_USERS_AS_OBJECT = "map<string, array<bigint>>"

# Document-level settings, and the defaults used when they are missing.
_SETTING_DEFAULTS = {
    "popular_items": "NULL",
    "pool_multiplier": IndexSettings.pool_multiplier,
    "min_pool_size": IndexSettings.min_pool_size,
}


def encode_index(index: CandidateIndex, max_documents: int) -> DataFrame:
    """Serialize the index to at most ``max_documents`` ``doc_text`` rows, hash-partitioned by user."""
    users = F.sort_array(
        F.collect_list(F.expr("struct(user_id, recent_items AS item_ids)"))
    )
    document = F.struct(
        F.lit(FORMAT_VERSION).alias("artifact_version"),
        F.lit(index.settings.pool_multiplier).alias("candidate_pool_multiplier"),
        F.lit(index.settings.min_pool_size).alias("min_candidate_pool_size"),
        typed_literal(index.popular, "array<bigint>").alias("popular_items"),
        "user_recent_items",
    )
    return (
        index.recent.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(max_documents)))
        .agg(users.alias("user_recent_items"))
        .select(F.to_json(document).alias("doc_text"))
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document into ``users``, ``popular_items`` and the pool settings, or an ``error``.

    Null fields are treated as missing. Every occurrence of a duplicate field must match the schema.
    """
    return _validate_documents(
        with_parsed_document(documents.select("doc_id", "doc_text"))
    )


def with_parsed_document(documents: DataFrame) -> DataFrame:
    """Replace ``doc_text`` with the parsed struct ``doc``, which is null for malformed documents."""
    text = F.col("doc_text")
    is_json_object = F.isnotnull(parse_json_object(text))
    content = F.coalesce(
        _parse_layout(text, _USERS_AS_LIST), _parse_layout(text, _USERS_AS_OBJECT)
    )
    has_null_id = """exists(parsed.popular_items, item -> item IS NULL)
                     OR exists(parsed.users, u -> u.user_id IS NULL OR u.item_ids IS NULL
                                                  OR exists(u.item_ids, item -> item IS NULL))"""
    other_columns = documents.drop("doc_text").columns
    return (
        repartition_small_input(documents)
        .select(
            *other_columns,
            with_pushdown_barrier(parsed=F.when(is_json_object, content)),
        )
        .select(
            *other_columns,
            with_pushdown_barrier(doc=F.expr(f"if({has_null_id}, NULL, parsed)")),
        )
    )


def merge_document_parts(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge and validate documents read in parts, each parsed by ``with_parsed_document``.

    Returns the ``parse_documents`` output without the users, which may not fit in one row, and a
    second DataFrame of users for ``explode_users``. For duplicate fields, the last value is used.
    """

    def last_non_null(column: str) -> str:
        return f"max_by({column}, nvl2({column}, part, NULL))"

    fields = [
        f"{last_non_null(f'doc.{name}')} AS {name}"
        for name in ("version", *_SETTING_DEFAULTS)
    ]
    fields.append(f"{last_non_null('slice(doc.users, 1, 0)')} AS users")
    merged_doc = (
        f"if(count_if(doc IS NULL) = 0, struct({', '.join(fields)}), NULL) AS doc"
    )
    user_parts = parts.filter("doc.users IS NOT NULL")
    last_list_starts = (
        user_parts.filter("NOT continues")
        .groupBy("doc_id")
        .agg(F.max("part").alias("restart"))
    )
    users = with_file_lookup(
        user_parts, Lookup(materialize(last_list_starts), ("doc_id",))
    )
    return (
        _validate_documents(parts.groupBy("doc_id").agg(F.expr(merged_doc))),
        users.filter("part >= restart").selectExpr("part AS doc_id", "doc.users"),
    )


def document_report(parsed: DataFrame) -> DataFrame:
    """Report each document's validation error, or its settings and user and popular item counts."""
    return parsed.selectExpr(
        "doc_id",
        "error",
        "bigint(array_size(array_distinct(users.user_id))) AS user_count",
        "bigint(array_size(popular_items)) AS popular_count",
        "pool_multiplier",
        "min_pool_size",
    )


def explode_users(parsed: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``recent_items`` per user and ``group_cols``, keeping the last entry of any duplicates."""
    entries = parsed.select("doc_id", F.posexplode("users").alias("position", "entry"))
    return entries.groupBy(*group_cols, F.col("entry.user_id").alias("user_id")).agg(
        F.max_by("entry.item_ids", F.struct("doc_id", "position")).alias("recent_items")
    )


def document_pools(parsed: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Build each user's candidate ``pool`` for ``top_k`` items, using their document's settings."""
    limit = pool_limit(F.lit(top_k), F.col("pool_multiplier"), F.col("min_pool_size"))
    doc_settings = parsed.select(
        "doc_id",
        limit.alias("pool_limit"),
        F.array_distinct("popular_items").alias("popular"),
    )
    pool = candidate_pool("recent_items", F.col("popular"), F.col("pool_limit"))
    return (
        explode_users(parsed, "doc_id")
        .join(doc_settings, "doc_id")
        .select("doc_id", "user_id", "recent_items", "pool_limit", pool.alias("pool"))
    )


def _validate_documents(documents: DataFrame) -> DataFrame:
    error = first_true_name(
        {
            "bad_json": F.isnull("doc"),
            "bad_version": F.expr(f"NOT doc.version <=> {FORMAT_VERSION}"),
            "no_users": F.isnull("doc.users"),
            "no_popular_items": F.expr(
                "coalesce(array_size(doc.popular_items), 0) = 0"
            ),
        }
    )
    field_exprs = (
        f"if(error IS NULL, coalesce(doc.{name}, {default}), NULL) AS {name}"
        for name, default in {"users": "NULL", **_SETTING_DEFAULTS}.items()
    )
    return documents.withColumn("error", error).selectExpr(
        "doc_id", "error", *field_exprs
    )


def _parse_layout(text: Column, users_type: str) -> Column:
    """Parse a document in one layout and normalize it, returning null on a schema mismatch."""
    schema = f"{_SHARED_FIELDS}, user_recent_items {users_type}, _misfit string"
    parsed = F.from_json(
        text, schema, {**STRICT_JSON, "columnNameOfCorruptRecord": "_misfit"}
    )

    def to_user_struct(entry: Column) -> Column:
        return F.struct(
            parse_integer(entry.key).alias("user_id"), entry.value.alias("item_ids")
        )

    def normalize(doc: Column) -> Column:
        users = doc.user_recent_items
        if users_type == _USERS_AS_OBJECT:
            users = F.transform(F.map_entries(users), to_user_struct)
        content = F.struct(
            doc.artifact_version.alias("version"),
            users.alias("users"),
            doc.popular_items.alias("popular_items"),
            doc.candidate_pool_multiplier.alias("pool_multiplier"),
            doc.min_candidate_pool_size.alias("min_pool_size"),
        )
        return F.when(doc["_misfit"].isNull(), content)

    return bind_once(parsed, normalize)
