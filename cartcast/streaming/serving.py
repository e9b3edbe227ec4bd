"""Serve streaming requests using the latest model, index and state.

Every micro-batch re-checks the stores, so a model promotion, a rebuilt index or new live state
takes effect in the next batch without a restart. For large tables, a batch reads only the pages
containing its users and items. Data shared across batches is cached until its store changes.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions.columns import is_in_longs, typed_literal, create_literal_df
from cartcast.operators.entities import EntityTables
from cartcast.operators.features import FeatureSources
from cartcast.operators.scoring import TreeModel
from cartcast.operators.serving import (
    DEFAULT_THRESHOLD,
    predict,
    recommend,
    with_candidate_lists,
)
from cartcast.plans.feature_store import read_snapshots
from cartcast.schemas import PAIR_KEYS
from cartcast.scratch import materialize
from cartcast.sources.buckets import LookupKeys
from cartcast.sources.index_files import load_saved_index
from cartcast.sources.models import load_saved_model
from cartcast.sources.store import Append, TableChange, Store
from cartcast.sources.topics import Topic
from cartcast.streaming.live_state import read_live_state, start_live_state
from cartcast.streaming.runner import start

T = TypeVar("T")

# Maps each ``FeatureSources`` field to the function that reads it from its store.
_FEATURE_READERS = {"live": read_live_state, "snapshots": read_snapshots}


@dataclass(frozen=True)
class ServingStores:
    """Paths to the input stores for serving. Only the registry must be non-empty.

    ``snapshots`` may be the snapshot tables themselves or an online store loaded from them.
    """

    registry: str
    live_state: str
    snapshots: str
    index: str

    @classmethod
    def under(cls, base_dir: str) -> "ServingStores":
        """Return the default layout, with one subdirectory of ``base_dir`` per store."""
        return cls(*(f"{base_dir}/{field.name}" for field in fields(cls)))

    def feature_sources(self, spark: SparkSession) -> FeatureSources:
        """Load the latest live state and snapshots. A store with no commits is unavailable."""
        return _load_feature_sources(_VersionedCache(self).feature_stores(spark))


class _VersionedCache:
    """Caches values across micro-batches, reloading each when its store's version changes."""

    def __init__(self, stores: ServingStores) -> None:
        self._stores = stores
        self._kept: dict[str, tuple[object, Any]] = {}

    def newest(self, spark: SparkSession, path: str) -> Store:
        """Return a store's latest version, reusing its cached file listing if it is unchanged."""
        store = Store.open(spark, path)
        return self._keep(path, store.version, lambda: store)

    def model(self, spark: SparkSession) -> tuple[int, TreeModel]:
        """Return the latest registry version and its model."""
        store = self.newest(spark, self._stores.registry)
        return store.version, self._keep(
            "model", store.version, lambda: load_saved_model(store)
        )

    def feature_stores(self, spark: SparkSession) -> dict[str, Store]:
        """Return the available feature stores, keyed by source name."""
        paths = zip(_FEATURE_READERS, (self._stores.live_state, self._stores.snapshots))
        return {
            name: store
            for name, path in paths
            if (store := self.newest(spark, path)).version
        }

    def popular_state(
        self, stores: dict[str, Store], item_ids: list[int]
    ) -> FeatureSources:
        """Return the cached state of an index's popular items, at most one small row per item."""

        def load_item_state(name: str) -> EntityTables:
            spark = stores[name].spark
            lookup_keys = LookupKeys(
                create_literal_df(
                    spark, [{"id": item_id} for item_id in item_ids], "id bigint"
                )
            )
            item_df = _FEATURE_READERS[name](stores[name], items=lookup_keys)["item"]
            arrow_table = item_df.filter(is_in_longs("item_id", item_ids)).toArrow()
            return {"item": spark.createDataFrame(arrow_table, item_df.schema)}

        def get_cached_state(name: str) -> EntityTables:
            version = stores[name].version, item_ids
            return self._keep(f"popular {name}", version, lambda: load_item_state(name))

        return FeatureSources(**{name: get_cached_state(name) for name in stores})

    def _keep(self, key: str, version: object, loader: Callable[[], T]) -> T:
        if key not in self._kept or self._kept[key][0] != version:
            self._kept[key] = version, loader()
        return self._kept[key][1]


def _load_feature_sources(
    stores: dict[str, Store], *lookup_keys: LookupKeys
) -> FeatureSources:
    tables = {
        name: _FEATURE_READERS[name](store, *lookup_keys)
        for name, store in stores.items()
    }
    return FeatureSources(**tables)


def start_predictions(
    requests: DataFrame,
    stores: ServingStores,
    output: str,
    interval: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Append the response to each prediction request, with ``model_version``, to ``answers``."""
    cache = _VersionedCache(stores)

    def predict_batch(batch: DataFrame, store: Store) -> list[TableChange]:
        batch_requests, (model_version, model) = materialize(batch), cache.model(
            store.spark
        )
        users, items = (LookupKeys(batch_requests.select(key)) for key in PAIR_KEYS)
        sources = _load_feature_sources(cache.feature_stores(store.spark), users, items)
        predictions = predict(batch_requests, model, sources, threshold)
        return [
            Append(
                "answers", predictions.withColumn("model_version", F.lit(model_version))
            )
        ]

    return start(requests, output, predict_batch, interval)


def start_recommendations(
    requests: DataFrame,
    stores: ServingStores,
    output: str,
    interval: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Append each request's full ranking to ``ranked``, or its failure reason to ``failed``.

    Rankings include the ``model_version`` and ``index_version`` that produced them.
    """
    cache = _VersionedCache(stores)

    def recommend_batch(batch: DataFrame, store: Store) -> list[TableChange]:
        batch_requests, (model_version, model) = materialize(batch), cache.model(
            store.spark
        )
        users = LookupKeys(batch_requests.select("user_id"))
        index_store = cache.newest(store.spark, stores.index)
        index = load_saved_index(index_store, users) if index_store.version else None
        popular_items = index.popular if index else []
        feature_stores = cache.feature_stores(store.spark)
        personalized_items = F.array_except(
            "item_ids", typed_literal(popular_items, "array<bigint>")
        )
        items = LookupKeys(
            with_candidate_lists(batch_requests, index).select(
                F.explode(personalized_items)
            )
        )
        sources = _load_feature_sources(feature_stores, users, items)
        popular_sources = cache.popular_state(feature_stores, popular_items)
        recommendations = recommend(
            batch_requests, model, index, sources, threshold, popular_sources
        )
        version_columns = {
            "model_version": F.lit(model_version),
            "index_version": F.lit(index_store.version),
        }
        return [
            Append("ranked", recommendations.ranked.withColumns(version_columns)),
            Append("failed", recommendations.failed),
        ]

    return start(requests, output, recommend_batch, interval)


def start_service(
    topic: Topic,
    predict_requests: DataFrame,
    recommend_requests: DataFrame,
    stores: ServingStores,
    output: str,
    interval: str | None = "1 second",
    threshold: float = DEFAULT_THRESHOLD,
) -> list[StreamingQuery]:
    """Start concurrent queries for event ingestion, predictions and recommendations.

    Responses go to the ``predictions`` and ``recommendations`` stores under ``output``. The event
    query comes first in the returned list.
    """
    spark = predict_requests.sparkSession
    options = (interval, threshold)
    return [
        start_live_state(spark, topic, stores.live_state, interval),
        start_predictions(predict_requests, stores, f"{output}/predictions", *options),
        start_recommendations(
            recommend_requests, stores, f"{output}/recommendations", *options
        ),
    ]
