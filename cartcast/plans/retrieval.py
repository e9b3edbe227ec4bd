"""Jobs that build the candidate sources for recommendation retrieval."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cartcast.errors import InputError
from cartcast.operators.events import usable_events
from cartcast.operators.index_documents import document_pools, parse_documents
from cartcast.operators.retrieval import DEFAULT_TOP_K, IndexSettings, build_index
from cartcast.operators.tastes import TasteModel, TasteSettings, fit_taste_model
from cartcast.scratch import materialize
from cartcast.sources.index_files import read_index, save_index
from cartcast.sources.store import Replace, Store


def build_candidate_index(
    log: DataFrame,
    output: str,
    settings: IndexSettings = IndexSettings(),
    gzipped: bool = False,
) -> Store:
    """Write each user's recent items and the popular items as JSON documents."""
    index = build_index(usable_events(log), settings)
    if not index.popular:
        raise InputError("There is no usable event to build a candidate index from")
    return save_index(Store.open(log.sparkSession, output), index, gzipped)


def import_index(spark: SparkSession, documents_path: str, output: str) -> Store:
    """Import JSON documents in either supported layout as the serving index."""
    return save_index(Store.open(spark, output), read_index(spark, documents_path))


def unpack_index_documents(
    documents: DataFrame, output: str, top_k: int = DEFAULT_TOP_K
) -> Store:
    """Write candidates from valid index documents to ``pools`` and errors to ``refused``."""
    parsed_df = materialize(parse_documents(documents))
    return Store.open(documents.sparkSession, output).commit(
        Replace("pools", document_pools(parsed_df, top_k)),
        Replace(
            "refused", parsed_df.filter("error IS NOT NULL").select("doc_id", "error")
        ),
    )


def train_taste_model(
    log: DataFrame, output: str, settings: TasteSettings = TasteSettings()
) -> Store:
    """Fit a taste model to the event log and save it."""
    model = fit_taste_model(usable_events(log), settings)
    return Store.open(log.sparkSession, output).commit(
        Replace("interests", model.interests),
        Replace("tastes", model.tastes),
        settings=asdict(settings),
    )


def retrieve_taste_candidates(model_store: Store, output: str) -> Store:
    """Overwrite the ``candidates`` table with per-user recommendations from a saved taste model."""
    interests = model_store.read("interests")
    tastes = model_store.read("tastes")
    candidates_df = TasteModel(
        interests, tastes, TasteSettings(**model_store.notes["settings"])
    ).recommend()
    sorted_df = candidates_df.sortWithinPartitions("user_id", "item_rank")
    return Store.open(model_store.spark, output).commit(
        Replace("candidates", sorted_df)
    )
