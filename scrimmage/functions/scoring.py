"""Column expressions for calculating fantasy points."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from scrimmage.functions.numeric import nan_to_null
from scrimmage.rules import FULL_PPR, ScoringTiers
from scrimmage.schemas import PROVIDER_STAT_MAPPING


def weighted_points(weights: Mapping[str, float | Column] = FULL_PPR) -> Column:
    """Return the weighted sum of the stat columns, added in ``weights`` order, or null if any stat is missing."""
    return nan_to_null(
        sum((col(stat) * weight for stat, weight in weights.items()), lit(0.0))
    )


def tiered_points(value: Column, tiers: ScoringTiers) -> Column:
    """Return the points for the tier containing ``value``, or null if it is null or below the lowest tier."""
    tier_cases = [
        when(value >= lower_bound, points)
        for lower_bound, points in sorted(tiers, reverse=True)
    ]
    return coalesce(*tier_cases).cast("long")


def offense_stats() -> dict[str, Column]:
    """Return expressions that derive the eleven offense stats from the provider's columns.

    A stat with a single source column preserves nulls. Providers omit the components of a
    composite stat that do not apply to a player, so null components are treated as zero.
    """
    stats = {}
    for stat, source_columns in PROVIDER_STAT_MAPPING.items():
        terms = [f"double({column})" for column in source_columns]
        stats[stat] = expr(
            terms[0]
            if len(terms) == 1
            else " + ".join(f"coalesce({term}, 0)" for term in terms)
        )
    return stats
