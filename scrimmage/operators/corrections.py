"""Later changes to stat lines, and the comparison of computed points with the provider's."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    when,
)

from scrimmage.functions.numeric import differs, nan_to_null, round_points
from scrimmage.functions.scoring import offense_stats, weighted_points
from scrimmage.operators.player_week import score_lines
from scrimmage.operators.points import season_total_columns
from scrimmage.rules import LOADED_POSITIONS
from scrimmage.schemas import GAME, PLAYER_SEASON, RAW_STAT_COLUMNS

RECONCILIATION_TOLERANCE = 0.01
# How far a sum can move by being added up in another order.
FLOAT_NOISE = 1e-10


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Per game, the correction issued last; of simultaneous ones, that with the highest id."""
    correction = struct(
        "issued_at", "correction_id", "voided", "position", *RAW_STAT_COLUMNS
    )
    return (
        corrections.groupBy(*GAME)
        .agg(F.max(correction).alias("winner"))
        .select(*GAME, "winner.*")
    )


def corrected_games(games: DataFrame, winners: DataFrame) -> DataFrame:
    """The ``scored_games`` once ``winners`` have replaced, added or withdrawn theirs, with any ``correction_id``."""
    new_lines = score_lines(winners.filter("NOT voided"), keep=("correction_id",))
    return games.join(winners, list(GAME), "left_anti").unionByName(
        new_lines, allowMissingColumns=True
    )


def game_versions(raw_lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Lines and corrections as one feed with a ``version`` that sorts by precedence, and its ``arrived_at``.

    An original line has no ``issued_at``, and null sorts below every correction. Serves streams too.
    """
    counts = col("position").isin(*LOADED_POSITIONS) & expr("voided IS NOT TRUE")
    version = struct(
        "issued_at",
        "correction_id",
        counts.alias("counts"),
        weighted_points().alias("fantasy_points"),
    )
    feed = raw_lines.unionByName(corrections, allowMissingColumns=True)
    arrived_at = coalesce("issued_at", "published_at").alias("arrived_at")
    return feed.withColumns(offense_stats()).select(
        *GAME, version.alias("version"), arrived_at
    )


def corrected_totals(versions: DataFrame) -> DataFrame:
    """Season totals over the leading one of each game's ``game_versions``, and how many of those are corrections."""
    leading = (
        versions.groupBy(*GAME)
        .agg(F.max("version").alias("version"))
        .select(*GAME, "version.*")
    )
    corrected = count("correction_id").alias("corrected_games")
    return (
        leading.filter("counts")
        .groupBy(*PLAYER_SEASON)
        .agg(*season_total_columns(), corrected)
    )


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose row differs between two versions of a table: ``change_type`` and the structs ``old``, ``new``."""
    values = struct(*[column for column in new.columns if column not in keys])
    pairs = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )

    def changed(column: str, data_type: str) -> Column:
        before = col("old")[column]
        after = col("new")[column]
        return (
            differs(before, after, FLOAT_NOISE)
            if data_type == "double"
            else ~before.eqNullSafe(after)
        )

    updated = [
        changed(column, data_type)
        for column, data_type in new.dtypes
        if column not in keys
    ]
    return pairs.withColumn("change_type", change_type).filter(
        reduce(or_, updated, col("change_type") != "update")
    )


def visibly_changed(columns: Sequence[str]) -> Column:
    """For ``changed_rows``: a row came or went, or one of ``columns`` moved by more than the rounding of points."""
    moved = [differs(col("old")[column], col("new")[column]) for column in columns]
    return reduce(or_, moved, col("change_type") != "update")


def point_gaps(player_week: DataFrame, provider_points: DataFrame) -> DataFrame:
    """Each game's ``fantasy_points`` beside the provider's ``fantasy_points_ppr``, and the ``gap`` between them."""
    figures = provider_points.select(
        *GAME, nan_to_null("fantasy_points_ppr").alias("provider_points")
    ).distinct()
    pairs = player_week.select(*GAME, "fantasy_points").join(figures, list(GAME))
    return pairs.withColumn(
        "gap", round_points(F.abs(col("fantasy_points") - col("provider_points")))
    )


def reconciliation_summary(
    gaps: DataFrame, tolerance: float = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """Per season, whether every game has both figures and they agree."""
    seasons = gaps.groupBy("season").agg(
        count("*").alias("rows_compared"),
        count_if(isnull("gap")).alias("missing_gaps"),
        count_if(col("gap") >= tolerance).alias("large_gaps"),
        F.max("gap").alias("max_gap"),
    )
    return seasons.withColumn("passed", col("missing_gaps") + col("large_gaps") == 0)


def mismatched_games(
    gaps: DataFrame, tolerance: float = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """The games that fail the reconciliation, and why."""
    reason = (
        when(isnull("fantasy_points"), "no_score")
        .when(isnull("provider_points"), "no_provider_figure")
        .otherwise("differs")
    )
    failing = gaps.filter(isnull("gap") | (col("gap") >= tolerance))
    return failing.withColumns(
        {"provider_points": round_points("provider_points"), "reason": reason}
    )
