"""Exact quantiles per time window, without shuffling all of a window's values to one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.skew import (
    Lookup,
    RunningAggregate,
    with_lookups,
    with_running_aggregates,
)
from cartcast.scratch import materialize

# Values are first counted in logarithmic bins, each about 9% wide.
_BINS_PER_DOUBLING = 8


def window_quantiles(
    values: DataFrame, quantiles: Mapping[str, float], ticks_per_window: int = 1
) -> DataFrame:
    """Compute each window's ``total`` value count and one column per named quantile.

    ``values`` has an integer ``tick`` and a non-negative ``value``, and is scanned more than once.
    Window ``last_tick`` covers that tick and the ``ticks_per_window - 1`` before it. Quantile q is
    the value at position q * (total - 1), interpolated linearly between its two neighbours.

    A histogram locates the bins containing the target positions, and only their values are ranked.
    Overlapping windows therefore replicate bin counts rather than input rows.
    """
    max_tick_offset = ticks_per_window - 1
    positions = {
        name: f"{quantile!r}D * (total - 1)" for name, quantile in quantiles.items()
    }
    binned_values = values.selectExpr(
        "*", f"floor(log2(greatest(value, 1e-300)) * {_BINS_PER_DOUBLING}) AS bin"
    )

    is_target_bin = " OR ".join(
        f"(ceil({position}) >= below AND floor({position}) < below + in_bin)"
        for position in positions.values()
    )
    # Window partitions stay small: at most one row per bin, regardless of the number of values.
    target_bins = (
        binned_values.groupBy("tick", "bin")
        .count()
        .selectExpr(
            "*", f"explode(sequence(tick, tick + {max_tick_offset})) AS last_tick"
        )
        .groupBy("last_tick", "bin")
        .agg(
            *map(
                F.expr,
                ["sum(count) AS in_bin", "min(tick) AS low", "max(tick) AS high"],
            )
        )
        .selectExpr(
            "*",
            "sum(in_bin) OVER (PARTITION BY last_tick ORDER BY bin) - in_bin AS below",
            "sum(in_bin) OVER (PARTITION BY last_tick) AS total",
        )
        .filter(is_target_bin)
        .selectExpr(
            "last_tick", "total", "bin", "below", "explode(sequence(low, high)) AS tick"
        )
    )

    value_counts = materialize(
        with_lookups(binned_values, Lookup(target_bins, ("tick", "bin"), "inner"))
        .groupBy("last_tick", "total", "bin", "below", "value")
        .count()
    )
    ranked_values = with_running_aggregates(
        value_counts,
        ["value"],
        [RunningAggregate("smaller", ("last_tick", "bin"), "sum", "count")],
    )

    def value_at(position: str) -> str:
        return f"min(if({position} < below + smaller + count, value, NULL))"

    def interpolate(position: str) -> str:
        low = value_at(f"floor({position})")
        high = value_at(f"ceil({position})")
        return f"{low} + ({position} - floor({position})) * ({high} - {low})"

    return ranked_values.groupBy("last_tick", "total").agg(
        *(
            F.expr(interpolate(position)).alias(name)
            for name, position in positions.items()
        )
    )
