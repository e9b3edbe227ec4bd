"""Build feature vectors for requests from live state, snapshots or caller-supplied overrides."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import first_true_name, alias_columns
from cartcast.operators.entities import EntityTables
from cartcast.operators.history import feature_columns, with_arrivals_as_of
from cartcast.operators.skew import Lookup, with_lookups
from cartcast.schemas import COUNT_FEATURES, ENTITY_KEYS, HISTORY_FEATURES, PAIR_KEYS

ALL_KINDS = tuple(ENTITY_KEYS)


@dataclass(frozen=True)
class FeatureSources:
    """The feature sources used for serving. None marks a source as unavailable."""

    live: EntityTables | None = None
    snapshots: EntityTables | None = None

    def lookups(self, kinds: Sequence[str] = ALL_KINDS) -> list[Lookup]:
        """Return the lookup joins for the given entity kinds from each available source."""
        return state_lookups(kinds, **self._available())

    def choose(self, df: DataFrame) -> DataFrame:
        """Select one feature source per row, in priority order: live, snapshot, ``manual`` struct.

        ``df`` must already be joined with the ``lookups`` of all kinds. Adds ``feature_source`` and
        the six features as doubles, or ``feature_error`` if no source applies. Sources are never
        mixed: if live state has only the item, the user is treated as having no history.
        """
        has_ids = F.expr("user_id IS NOT NULL AND item_id IS NOT NULL")
        has_live_state = " OR ".join(
            f"realtime_{kind}_count IS NOT NULL" for kind in ALL_KINDS
        )
        can_serve = {"realtime": has_ids & F.expr(has_live_state), "snapshot": has_ids}
        source_conditions = {name: can_serve[name] for name in self._available()}

        def source_case_sql(suffix: str) -> str:
            cases = " ".join(
                f"WHEN '{name}' THEN {name}_{{kind}}_{suffix}"
                for name in source_conditions
            )
            return f"CASE feature_source {cases} END" if cases else "NULL"

        source = F.col("feature_source")
        is_manual = source == "manual"
        has_source = source.isNotNull()
        features = {
            name: F.when(is_manual, F.col(f"manual.{name}")).when(has_source, value)
            for name, value in feature_columns(
                source_case_sql("count"), source_case_sql("last"), "as_of"
            ).items()
        }
        error_reason = F.when(has_ids, "store_unavailable").otherwise(
            "missing_features"
        )
        return df.withColumn(
            "feature_source",
            first_true_name(source_conditions | {"manual": F.isnotnull("manual")}),
        ).withColumns(features | {"feature_error": F.when(~has_source, error_reason)})

    def _available(self) -> dict[str, EntityTables]:
        sources = {"realtime": self.live, "snapshot": self.snapshots}
        return {name: tables for name, tables in sources.items() if tables is not None}


def feature_overrides(prefix: str = "") -> Column:
    """Return the six caller-supplied features under ``prefix`` as a struct, or null if any is null."""
    all_present = " AND ".join(
        f"{prefix}{name} IS NOT NULL" for name in HISTORY_FEATURES
    )
    fields = ", ".join(f"{prefix}{name} AS {name}" for name in HISTORY_FEATURES)
    return F.expr(f"if({all_present}, struct({fields}), NULL)")


def filter_identified_requests(requests: DataFrame) -> DataFrame:
    """Select the id, ``as_of`` time, user and item of requests that have both a user and an item."""
    return requests.dropna(subset=list(PAIR_KEYS)).select(
        "request_id", "as_of", *PAIR_KEYS
    )


def state_lookups(kinds: Sequence[str], **sources: EntityTables) -> list[Lookup]:
    """Build joins that add ``<source>_<kind>_count`` and ``<source>_<kind>_last``, null if unmatched."""
    return [
        Lookup(
            tables[kind].selectExpr(
                *ENTITY_KEYS[kind],
                f"event_count AS {source}_{kind}_count",
                f"last_event_ts AS {source}_{kind}_last",
            ),
            ENTITY_KEYS[kind],
        )
        for kind in kinds
        for source, tables in sources.items()
    ]


def with_state(df: DataFrame, **sources: EntityTables) -> DataFrame:
    """Join user, item and user-item state onto ``df`` using ``state_lookups``."""
    return with_lookups(df, *state_lookups(ALL_KINDS, **sources))


def with_stored_features(requests: DataFrame, tables: EntityTables) -> DataFrame:
    """Add the six features at each request's ``as_of``. Unmatched entities have no history."""
    features = feature_columns("stored_{kind}_count", "stored_{kind}_last", "as_of")
    return with_state(requests, stored=tables).select(
        *requests.columns, *alias_columns(features)
    )


def with_live_features(requests: DataFrame, live: EntityTables) -> DataFrame:
    """Add ``hit`` (whether live state has the user or the item) and the features, null on a miss."""
    return _null_features_on_miss(with_stored_features(requests, live))


def with_replayed_features(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Like ``with_live_features``, but replay messages to get the state at each request's ``as_of``."""
    return _null_features_on_miss(with_arrivals_as_of(requests, messages))


def _null_features_on_miss(df: DataFrame) -> DataFrame:
    is_hit = " OR ".join(f"{name} > 0" for name in COUNT_FEATURES.values())
    return df.withColumn("hit", F.expr(is_hit)).withColumns(
        {name: F.expr(f"if(hit, {name}, NULL)") for name in HISTORY_FEATURES}
    )
