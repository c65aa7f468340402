"""Definitions of the core tables derived from the raw tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from scrimmage.functions.scoring import weighted_points
from scrimmage.operators import drafts, leagues, points, value_board
from scrimmage.operators.baseline import fit_position_means, with_baseline
from scrimmage.operators.context import CONTEXT_FEATURES, with_context_features
from scrimmage.operators.features import with_features, union_with_upcoming
from scrimmage.operators.player_week import join_players, scored_games
from scrimmage.operators.players import validate_players
from scrimmage.operators.quality import accepted
from scrimmage.operators.schedule import bye_weeks
from scrimmage.operators.splits import (
    DEFAULT_SPLIT,
    SeasonSplit,
    build_labeled_examples,
)
from scrimmage.rules import FULL_PPR, Weights
from scrimmage.schemas import GAME_KEY, PLAYER_WEEK_SCHEMA, WEEKLY_STATS_SCHEMA
from scrimmage.sources.files import fingerprint
from scrimmage.sources.history import read_history
from scrimmage.sources.league_json import validate_exports
from scrimmage.sources.raw import raw_path, read_raw


class Tables:
    """Lazy DataFrames over a directory of raw tables. Apart from counts, nothing is computed until a job runs an action.

    ``history`` lists paths of stored player-week tables. If given, they replace the raw stat lines in all
    downstream tables. Each game is read from the first table that contains it and scored with ``weights``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str | None,
        *,
        seasons: Sequence[int] | None = None,
        weights: Weights = FULL_PPR,
        split: SeasonSplit = DEFAULT_SPLIT,
        history: Sequence[str] = (),
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.seasons = seasons
        self.weights = weights
        self.split = split
        self.history = history
        self._raw: dict[str, DataFrame] = {}

    def raw(self, table_name: str) -> DataFrame:
        if table_name not in self._raw:
            self._raw[table_name] = read_raw(
                self.spark, self.input_dir, table_name, self.seasons
            )
        return self._raw[table_name]

    @cached_property
    def byes(self) -> DataFrame:
        return bye_weeks(self.raw("raw_schedules"))

    @cached_property
    def screened_players(self) -> DataFrame:
        return validate_players(self.raw("raw_rosters"), self.byes)

    @cached_property
    def players(self) -> DataFrame:
        return accepted(self.screened_players)

    @cached_property
    def stored_history(self) -> DataFrame:
        games_df = read_history(self.spark, self.history).withColumn(
            "fantasy_points", weighted_points(self.weights)
        )
        return (
            games_df
            if self.seasons is None
            else games_df.filter(col("season").isin(list(self.seasons)))
        )

    @cached_property
    def games(self) -> DataFrame:
        """Weekly stats with fantasy points, before the join to players."""
        if self.history:
            return self.stored_history.select(
                *WEEKLY_STATS_SCHEMA.names, "fantasy_points"
            )
        return scored_games(self.raw("raw_stats"), self.weights)

    @cached_property
    def player_week(self) -> DataFrame:
        if self.history:
            return self.stored_history.select(*PLAYER_WEEK_SCHEMA.names)
        return join_players(self.games, self.players)

    def player_week_with(self, *extra_columns: str) -> DataFrame:
        """Return the player-week table with extra columns from ``raw_stats``, given as SQL expressions."""
        if self.history:
            stats_df = (
                self.raw("raw_stats").selectExpr(*GAME_KEY, *extra_columns).distinct()
            )
            return self.player_week.join(stats_df, list(GAME_KEY), "left")
        return join_players(
            scored_games(self.raw("raw_stats"), self.weights, extra_columns),
            self.players,
        )

    @cached_property
    def games_digest(self) -> str:
        """A fingerprint of the input to ``player_week``, used to detect changes.

        Raw tables are fingerprinted by their files. Stored tables are rewritten on every run, so their
        training and validation rows are hashed instead, which requires a scan.
        """
        if not self.history:
            return self.fingerprint("raw_rosters", "raw_schedules", "raw_stats")
        train_val_df = self.player_week.filter(col("season") <= self.split.val)
        digest = train_val_df.agg(
            bit_xor(xxhash64(*GAME_KEY, "position", "team", "fantasy_points"))
        ).first()[0]
        return f"{(digest or 0) % 2**64:016x}"

    def fingerprint(self, *table_names: str) -> str:
        return fingerprint(
            self.spark,
            [raw_path(self.input_dir, table_name) for table_name in table_names],
        )

    @cached_property
    def features(self) -> DataFrame:
        return with_features(self.player_week)

    @cached_property
    def games_in_context(self) -> DataFrame:
        """The feature table, including context features."""
        features_df = with_features(self.player_week_with("opponent_team"))
        return with_context_features(
            features_df, self.raw("raw_rosters"), self.raw("raw_schedules")
        )

    def features_with(self, feature_names: Sequence[str]) -> DataFrame:
        """Return the feature table, adding context features only if ``feature_names`` includes any."""
        return (
            self.features
            if set(feature_names).isdisjoint(CONTEXT_FEATURES)
            else self.games_in_context
        )

    def examples_with(self, feature_names: Sequence[str]) -> DataFrame:
        return build_labeled_examples(self.features_with(feature_names), self.split)

    def season_openers(self, season: int, feature_names: Sequence[str]) -> DataFrame:
        """Return a week 1 row for every player in ``season``, with features computed from prior seasons only."""
        opener_columns = {"week": lit(1), "opponent_team": lit(None).cast("string")}
        upcoming_df = self.players.filter(col("season") == season).withColumns(
            opener_columns
        )
        prior_games_df = self.player_week.filter(col("season") < season).select(
            *GAME_KEY, "fantasy_points"
        )
        features_df = with_features(union_with_upcoming(prior_games_df, upcoming_df))
        if not set(feature_names).isdisjoint(CONTEXT_FEATURES):
            features_df = with_context_features(
                features_df, self.raw("raw_rosters"), self.raw("raw_schedules")
            )
        return features_df.filter("is_upcoming")

    @cached_property
    def examples(self) -> DataFrame:
        return build_labeled_examples(self.features, self.split)

    @cached_property
    def position_means(self) -> DataFrame:
        return fit_position_means(self.player_week, self.split)

    @cached_property
    def baseline_games(self) -> DataFrame:
        """The validation and test games with their ``baseline`` forecast."""
        return with_baseline(
            self.examples.filter("split != 'train'"), self.position_means
        )

    @cached_property
    def lineup_scores(self) -> DataFrame:
        kicker_df = points.kicker_points(self.raw("kicker_stats"))
        dst_df = points.dst_points(self.raw("team_stats"))
        return points.lineup_scores(self.games, kicker_df, dst_df, self.players)

    @cached_property
    def scores(self) -> DataFrame:
        return self.lineup_scores.select(*GAME_KEY, "position", "points")

    @cached_property
    def last_season_projections(self) -> DataFrame:
        return value_board.last_season_projections(
            self.players, points.season_totals(self.player_week)
        )

    @cached_property
    def league_settings(self) -> DataFrame:
        return leagues.get_latest_settings(
            accepted(validate_exports(self.raw("league_exports")))
        )

    @cached_property
    def picks(self) -> DataFrame:
        return self.raw("draft_picks")

    @cached_property
    def valid_picks(self) -> DataFrame:
        return drafts.valid_picks(self.picks)
