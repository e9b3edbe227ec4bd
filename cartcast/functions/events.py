"""Column expressions for clickstream events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.schemas import CART_ADD, ENTITY_KEYS, EVENT_TYPES, PURCHASE, VIEW

# Implicit feedback weight per event type. Other types, including null, use the default weight.
EVENT_WEIGHTS = {CART_ADD: 3, PURCHASE: 5}
DEFAULT_EVENT_WEIGHT = 1


def has_required_fields() -> Column:
    """Check that the user ID, item ID and timestamp are non-null. The event type is not checked."""
    return F.expr(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL"
    )


def is_example() -> Column:
    """Check whether the event is a view or a cart add, the types that the model scores."""
    return F.col("event_type").isin(VIEW, CART_ADD)


def is_purchase() -> Column:
    """Check whether the event is a purchase."""
    return F.col("event_type") == PURCHASE


def has_unknown_type() -> Column:
    """Check whether the event type is null or not allowed on the live topic."""
    return F.isnull("event_type") | ~F.col("event_type").isin(*EVENT_TYPES)


def cart_flag() -> Column:
    """Return 1 for a cart add and 0 for other event types. This is the model's first feature."""
    return (F.col("event_type") == CART_ADD).cast("int")


def event_weight() -> Column:
    """Return the event's contribution to item popularity."""
    cases = " ".join(
        f"WHEN '{name}' THEN {weight}" for name, weight in EVENT_WEIGHTS.items()
    )
    return F.expr(f"double(CASE event_type {cases} ELSE {DEFAULT_EVENT_WEIGHT} END)")


def entity_id(entity_type: str) -> Column:
    """Concatenate the entity's IDs with a colon, e.g. ``7`` or ``7:42``. Null if any ID is null."""
    return F.expr(
        " || ':' || ".join(f"string({key})" for key in ENTITY_KEYS[entity_type])
    )


def entity_key(entity_type: str) -> Column:
    """Build the entity's serving state key, e.g. ``user:7``, ``item:42`` or ``user_item:7:42``."""
    return F.concat(F.lit(f"{entity_type}:"), entity_id(entity_type))
