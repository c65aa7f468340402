"""Detect data leakage by comparing point-in-time features at kickoff with features computed from the final history.

A feature never uses its own game or a later one. It can still depend on an earlier game's stat line that arrived late
or was corrected afterwards, which would not have been available to a model in production.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)

from scrimmage.functions.numeric import differs
from scrimmage.operators.features import (
    NUMERIC_FEATURES,
    TRAILING_GAMES,
    career,
    trailing_column_name,
)
from scrimmage.operators.joins import join_player_season, lookup_join
from scrimmage.schemas import GAME_KEY


def week_cutoffs(schedules: DataFrame) -> DataFrame:
    """Return each week's first kickoff time, after which lineups are locked."""
    return (
        schedules.groupBy("season", "week")
        .agg(F.min("kickoff_at").alias("cutoff"))
        .filter("cutoff IS NOT NULL")
    )


def find_leaking_games(
    versions: DataFrame, players: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Find the games in ``build_game_versions`` output whose features as of ``cutoff`` differ from the final values.

    Each row has the point-in-time features and a ``leaked_features`` count. A player's career is collected into
    one array, and features are recomputed only for games whose prior history was not yet final at the cutoff.
    """
    # The schedule bounds the number of cutoffs. Between two cutoffs, only a game's highest-precedence version matters.
    cutoff_micros = sorted(
        {ts for (ts,) in cutoffs.select(unix_micros("cutoff")).collect()}
    )
    past_cutoffs = F.filter(
        lit(cutoff_micros).cast("array<long>"),
        lambda ts: ts <= unix_micros("arrived_at"),
    )
    top_versions = versions.groupBy(*GAME_KEY, size(past_cutoffs)).agg(
        F.max(struct("version", "arrived_at")).alias("entry")
    )
    games = top_versions.groupBy(*GAME_KEY).agg(
        collect_list("entry").alias("entries"), F.max("entry").alias("final")
    )
    games_with_cutoff = lookup_join(games, cutoffs, ["season", "week"], "left")
    valid_games = join_player_season(
        games_with_cutoff, players.filter("name IS NOT NULL"), "left_semi"
    )

    history_finalized_at = F.max("final.arrived_at").over(
        career().rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = valid_games.withColumn(
        "suspect", col("final.version.counts") & (history_finalized_at >= col("cutoff"))
    )
    game_struct = struct("season", "week", "cutoff", "suspect", "entries")
    careers = flagged.groupBy("player_id").agg(
        sort_array(collect_list(game_struct)).alias("career")
    )
    candidates = careers.select(
        "*", posexplode("career").alias("place", "game")
    ).filter("game.suspect")
    prior_games = F.slice("career", 1, col("place"))
    histories = candidates.select(
        "player_id",
        "game.season",
        "game.week",
        "game.cutoff",
        _history_as_of(prior_games, col("game.cutoff")).alias("known"),
        _history_as_of(prior_games, None).alias("final"),
    )
    as_of_features = _features_from_history(col("known"))
    final_features = _features_from_history(col("final"))
    leak_count = sum(
        differs(as_of_features[name], final_features[name]).cast("long")
        for name in NUMERIC_FEATURES
    )
    audit = struct(
        *[as_of_features[name].alias(name) for name in NUMERIC_FEATURES],
        leak_count.alias("leaked_features")
    )
    # The inline generator blocks predicate pushdown, which would evaluate the whole audit expression a second time.
    return histories.select(*GAME_KEY, "cutoff", inline(array(audit))).filter(
        "leaked_features > 0"
    )


def _history_as_of(games: Column, cutoff: Column | None) -> Column:
    """Select each game's highest-precedence version that arrived before ``cutoff``, and add its ``season``.

    All versions are considered if ``cutoff`` is None. A game is dropped unless the selected version has ``counts`` set.
    """

    def select_version(game: Column) -> Column:
        entries = game["entries"]
        if cutoff is not None:
            entries = F.filter(entries, lambda entry: entry["arrived_at"] < cutoff)
        return array_max(entries)["version"].withField("season", game["season"])

    return F.filter(transform(games, select_version), lambda version: version["counts"])


def _features_from_history(history: Column) -> dict[str, Column]:
    """Compute ``NUMERIC_FEATURES`` for a game in the row's ``season`` from the prior games in ``history``."""

    def sum_points(games: Column) -> Column:
        return aggregate(
            array_compact(games["fantasy_points"]), lit(0.0), lambda acc, x: acc + x
        )

    def count_scored_games(games: Column) -> Column:
        return size(array_compact(games["fantasy_points"])).cast("long")

    def avg_points(games: Column) -> Column:
        return try_divide(sum_points(games), count_scored_games(games))

    current_season = F.filter(history, lambda game: game["season"] == col("season"))
    prior_season = F.filter(history, lambda game: game["season"] == col("season") - 1)
    has_prior_season = size(prior_season) > 0
    return {
        **{
            trailing_column_name(n): avg_points(F.slice(reverse(history), 1, n))
            for n in TRAILING_GAMES
        },
        "season_to_date_avg": avg_points(current_season),
        "prior_season_total_points": when(has_prior_season, sum_points(prior_season)),
        "prior_season_games_played": when(
            has_prior_season, count_scored_games(prior_season)
        ),
        "prior_season_avg_points": avg_points(prior_season),
    }
