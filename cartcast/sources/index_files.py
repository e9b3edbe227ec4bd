"""Persistence for the candidate index.

The index is stored in two formats: newline-delimited JSON documents, optionally gzipped, for
external consumers; and the ``recent`` table, for user lookups at serving time. The live stream
writes its lists to a separate nested store, so that a rebuild can run concurrently with it.
"""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.operators.index_documents import (
    encode_index,
    merge_document_parts,
    explode_users,
    parse_documents,
    with_parsed_document,
)
from cartcast.operators.retrieval import (
    CandidateIndex,
    IndexSettings,
    merge_live_interactions,
)
from cartcast.scratch import materialize
from cartcast.sources import files
from cartcast.sources.buckets import LookupKeys
from cartcast.sources.json_parts import LARGE_ROW_OPTIONS, read_json_parts
from cartcast.sources.store import Replace, Store

# Keeps each document small enough to be built and parsed as a single value.
USERS_PER_DOCUMENT = 1_000


def save_index(store: Store, index: CandidateIndex, gzipped: bool = False) -> Store:
    """Commit the index as the store's next version, with user and item counts as metadata."""
    recent = materialize(index.recent)
    num_users = recent.count()
    documents = encode_index(
        replace(index, recent=recent), num_users // USERS_PER_DOCUMENT + 1
    )
    folder = store.new_folder("documents")
    documents.write.text(
        f"{store.path}/{folder}", compression="gzip" if gzipped else "none"
    )
    return store.commit(
        Replace("recent", recent, order=["user_id"]),
        documents=folder,
        users_indexed=num_users,
        popular_items=len(index.popular),
        settings=asdict(index.settings),
        popular=index.popular,
    )


def load_saved_index(store: Store, users: LookupKeys | None = None) -> CandidateIndex:
    """Load the index committed by ``save_index``, merged with updates from the live stream.

    The merge is by event time, so a rebuild never loses a live event, even one that is not yet in
    its event log. If ``users`` is given, other users' lists may be omitted.
    """
    if "recent" not in store:
        raise InputError(f"There is no candidate index at {store.path}")
    settings = IndexSettings(**store.notes["settings"])
    recent = store.read("recent", users)
    if "recent" in (live_store := live_lists_store(store)):
        recent = merge_live_interactions(
            recent, live_store.read("recent", users), settings.max_recent_items
        )
    return CandidateIndex(recent, store.notes["popular"], settings)


def live_lists_store(store: Store) -> Store:
    """Open the nested store that the live stream writes its recent-item lists to."""
    return Store.open(store.spark, f"{store.path}/live")


def documents_path(store: Store) -> str:
    """Return the path of a saved index's JSON documents."""
    return f"{store.path}/{store.notes['documents']}"


def load_exported_index(store: Store) -> CandidateIndex:
    """Load a saved index from its exported JSON documents, each a line of bounded length."""
    lines = store.spark.read.text(documents_path(store))
    documents = lines.selectExpr(
        "monotonically_increasing_id() AS doc_id", "value AS doc_text"
    )
    parsed = materialize(parse_documents(documents))
    return _index_from_documents(parsed, parsed, store.path)


def read_index(spark: SparkSession, path: str) -> CandidateIndex:
    """Load the documents under ``path`` as one index. Raise with the reason if any is invalid.

    A file may contain one or more documents of any size, pretty-printed or on a single line. Each
    task holds only a small chunk of a document in memory.
    """
    if not files.glob_exists(spark, path):
        raise InputError(f"There is no candidate index at {path}")
    parts = materialize(
        with_parsed_document(read_json_parts(spark, path)), **LARGE_ROW_OPTIONS
    )
    return _index_from_documents(*merge_document_parts(parts), path)


def _index_from_documents(
    documents: DataFrame, users: DataFrame, path: str
) -> CandidateIndex:
    metadata_df = (
        documents.drop("doc_id", "users").distinct().orderBy(F.asc_nulls_last("error"))
    )
    metadata_rows = metadata_df.take(2)
    if metadata_rows and metadata_rows[0].error:
        raise InputError(
            f"The candidate index at {path} is refused: {metadata_rows[0].error}"
        )
    if len(metadata_rows) != 1:
        raise InputError(f"The documents at {path} do not make up one candidate index")
    (metadata,) = metadata_rows
    settings = IndexSettings(
        pool_multiplier=metadata.pool_multiplier, min_pool_size=metadata.min_pool_size
    )
    recent = explode_users(users).withColumn(
        "recent_times", F.lit(None).cast("array<timestamp>")
    )
    return CandidateIndex(recent, list(dict.fromkeys(metadata.popular_items)), settings)
