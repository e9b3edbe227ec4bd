"""Column names, event types and explicit schemas shared by all jobs."""

PAIR_KEYS = ("user_id", "item_id")

# Key columns of the three entity types that the model's history features are computed for.
ENTITY_KEYS = {"user": ("user_id",), "item": ("item_id",), "user_item": PAIR_KEYS}

COUNT_FEATURES = {kind: f"{kind}_event_count_prev" for kind in ENTITY_KEYS}
RECENCY_FEATURES = {kind: f"{kind}_time_since_prev_event_sec" for kind in ENTITY_KEYS}
HISTORY_FEATURES = (*COUNT_FEATURES.values(), *RECENCY_FEATURES.values())

# Model input features, in the order used for storage and training.
FEATURES = ("is_addtocart", *HISTORY_FEATURES)

# Recency value for an entity with no previous event.
NO_HISTORY_SENTINEL = -1.0

# Event types accepted from the live topic. The stored event log may contain others.
VIEW, CART_ADD, FAVORITE, PURCHASE = EVENT_TYPES = (
    "view",
    "addtocart",
    "favorite",
    "transaction",
)

# Sort keys that define a total order: logged events by event time, messages by arrival.
LOG_ORDER = ("event_ts", "event_seq")
ARRIVAL_ORDER = ("received_ts", "msg_partition", "msg_offset")
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")

_MANUAL_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in HISTORY_FEATURES)

EVENT_LOG_SCHEMA = (
    "event_seq bigint, user_id bigint, item_id bigint, event_type string, "
    "event_ts timestamp, transaction_id bigint"
)
CSV_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
MESSAGES_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, received_ts timestamp, "
    "msg_key binary, msg_value binary"
)
PREDICT_REQUESTS_SCHEMA = (
    "request_id bigint, as_of timestamp, user_id bigint, item_id bigint, is_addtocart int, "
    + _MANUAL_FEATURES_SCHEMA
)
RECOMMEND_REQUESTS_SCHEMA = (
    "request_id bigint, as_of timestamp, user_id bigint, top_k int, is_addtocart int, "
    "candidate_item_ids array<bigint>, "
    f"candidates array<struct<item_id bigint, is_addtocart int, {_MANUAL_FEATURES_SCHEMA}>>"
)
CANDIDATE_FORMS_SCHEMA = "form_id bigint, user_id bigint, candidate_text string"
ONLINE_FEATURES_SCHEMA = "entity_key string, event_count bigint, last_event_text string, event_timestamp timestamp"
INDEX_DOCUMENTS_SCHEMA = "doc_id bigint, doc_text string"
REQUEST_LOG_SCHEMA = (
    "request_id bigint, ts timestamp, url_path string, http_method string, http_status int, "
    "latency_sec double, user_id bigint, item_id bigint, probas array<double>"
)
PREDICTION_LOG_SCHEMA = (
    "prediction_id bigint, served_ts timestamp, model_name string, user_id bigint, "
    "item_id bigint, proba double, threshold double"
)
MODEL_TREES_SCHEMA = (
    "tree_id bigint, model_name string, nodes array<struct<"
    "feature string, threshold double, left_node int, right_node int, leaf_value double>>"
)
