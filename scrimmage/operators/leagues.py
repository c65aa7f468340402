"""League settings, matchup results and standings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    map_from_arrays,
    map_zip_with,
    max_by,
    stack,
    struct,
    when,
)

from scrimmage.functions.numeric import nan_to_null, round_points
from scrimmage.functions.scoring import weighted_points
from scrimmage.operators.joins import lookup_join
from scrimmage.operators.ordering import Ordering, compute_group_sizes
from scrimmage.operators.partitions import repartition_by_keys
from scrimmage.operators.quality import drop_exact_duplicates
from scrimmage.rules import (
    DEFAULT_LEAGUE,
    LEAGUE_SIZE_FIELDS,
    OFFENSE_STATS,
    SCORING_FORMATS,
    STARTING_SLOTS,
    League,
)
from scrimmage.schemas import LEAGUE_SEASON_KEY, PLAYER_SEASON_KEY


def get_latest_settings(valid_exports: DataFrame) -> DataFrame:
    """Return the latest exported settings for each league-season, breaking ties by the highest export id."""
    settings = struct("export_id", *LEAGUE_SIZE_FIELDS, "roster_slots", "scoring")
    latest = max_by(settings, struct("exported_at", "export_id"))
    return (
        valid_exports.groupBy(*LEAGUE_SEASON_KEY)
        .agg(latest.alias("latest"))
        .select(*LEAGUE_SEASON_KEY, "latest.*")
    )


def _rule_sections() -> dict[str, Column]:
    sizes = map_from_arrays(lit(list(LEAGUE_SIZE_FIELDS)), array(*LEAGUE_SIZE_FIELDS))
    sections = {"league": sizes, "slot": col("roster_slots"), "scoring": col("scoring")}
    return {
        section: rules.cast("map<string, double>")
        for section, rules in sections.items()
    }


def _explode_rules(settings: DataFrame, sections: Mapping[str, Column]) -> DataFrame:
    section_map = map_from_arrays(lit(list(sections)), array(*sections.values()))
    section_rows = settings.select(
        *LEAGUE_SEASON_KEY, "export_id", explode(section_map).alias("section", "rules")
    )
    return section_rows.select(
        *LEAGUE_SEASON_KEY,
        "section",
        explode("rules").alias("rule_name", "amount"),
        "export_id",
    )


def league_rules(settings: DataFrame) -> DataFrame:
    """Return the settings in long format, with one row per league size field, roster slot and scoring weight."""
    return _explode_rules(settings, _rule_sections())


def rule_differences(
    settings: DataFrame, defaults: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Return each league-season's rules that differ from ``defaults``. A missing rule is treated as zero."""
    section_defaults = {
        "league": {field: getattr(defaults, field) for field in LEAGUE_SIZE_FIELDS},
        "slot": defaults.roster_slots,
        "scoring": defaults.scoring,
    }

    def zip_with_defaults(section: str, rules: Column) -> Column:
        amounts = [float(amount) for amount in section_defaults[section].values()]
        default_rules = map_from_arrays(
            lit(list(section_defaults[section])), lit(amounts)
        )
        return map_zip_with(
            rules, default_rules, lambda _, actual, default: array(actual, default)
        )

    sections = {
        section: zip_with_defaults(section, rules)
        for section, rules in _rule_sections().items()
    }
    actual = col("amount")[0]
    default = col("amount")[1]
    comparison = _explode_rules(settings, sections).select(
        *LEAGUE_SEASON_KEY,
        "section",
        "rule_name",
        coalesce(actual, lit(0.0)).alias("league_amount"),
        coalesce(default, lit(0.0)).alias("default_amount"),
        when(actual.isNull(), "missing")
        .when(default.isNull(), "extra")
        .otherwise("changed")
        .alias("difference"),
    )
    return comparison.filter("league_amount != default_amount")


def extract_league_rules(settings: DataFrame) -> DataFrame:
    """Extract offense ``weights`` and starting ``slots`` as fixed-schema structs for scoring and lineups."""
    weights = ", ".join(
        f"coalesce(scoring['{stat}'], 0) AS {stat}" for stat in OFFENSE_STATS
    )
    slots = ", ".join(
        f"greatest(roster_slots['{slot}'], 0) AS {slot}" for slot in STARTING_SLOTS
    )
    return settings.selectExpr(
        *LEAGUE_SEASON_KEY,
        "reg_season_weeks",
        f"struct({weights}) AS weights",
        f"struct({slots}) AS slots",
    )


def slot_columns() -> dict[str, Column]:
    """Return the slot count columns for rows joined to the output of ``extract_league_rules``."""
    return {slot: col(f"slots.{slot}") for slot in STARTING_SLOTS}


def classify_scoring_format(settings: DataFrame) -> DataFrame:
    """Derive each league-season's ``scoring_format`` from its points per reception, defaulting to 'custom'."""
    reception_weight = col("weights.receptions")
    cases = [
        when(reception_weight == weights["receptions"], name)
        for name, weights in SCORING_FORMATS.items()
    ]
    return extract_league_rules(settings).select(
        *LEAGUE_SEASON_KEY, coalesce(*cases, lit("custom")).alias("scoring_format")
    )


def league_player_totals(
    picks: DataFrame, settings: DataFrame, player_week: DataFrame
) -> DataFrame:
    """Compute each drafted player's regular-season points under both league and default scoring weights.

    Running totals are computed once per player-season. Each league then looks up the total as of
    the end of its regular season, instead of joining to every game.
    """
    season_window = Window.partitionBy(*PLAYER_SEASON_KEY).orderBy("week")
    running_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = player_week.filter(
        "fantasy_points IS NOT NULL AND week >= 1"
    ).select(
        *PLAYER_SEASON_KEY,
        "week",
        lead("week").over(season_window).alias("next_week"),
        count("*").over(running_window).alias("games"),
        *[
            F.sum(column).over(running_window).alias(column)
            for column in (*OFFENSE_STATS, "fantasy_points")
        ],
    )
    drafted = lookup_join(
        picks.select(*LEAGUE_SEASON_KEY, "player_id").distinct(),
        extract_league_rules(settings),
        LEAGUE_SEASON_KEY,
    )
    season_end_totals = lookup_join(drafted, running_totals, PLAYER_SEASON_KEY).filter(
        "week <= reg_season_weeks AND (next_week IS NULL OR next_week > reg_season_weeks)"
    )
    league_points = weighted_points(
        {stat: col(f"weights.{stat}") for stat in OFFENSE_STATS}
    )
    return season_end_totals.select(
        *LEAGUE_SEASON_KEY,
        "player_id",
        "games",
        round_points(league_points).alias("league_points"),
        round_points("fantasy_points").alias("default_points"),
    )


def unpivot_matchups(matchups: DataFrame) -> DataFrame:
    """Unpivot each matchup into home and away rows with ``roster_id``, ``score``, ``rival_id`` and ``rival_score``."""
    home_cols = ["home_roster_id", nan_to_null("home_score")]
    away_cols = ["away_roster_id", nan_to_null("away_score")]
    stacked = stack(
        lit(2), lit(True), *home_cols, *away_cols, lit(False), *away_cols, *home_cols
    )
    output_cols = ("is_home", "roster_id", "score", "rival_id", "rival_score")
    return matchups.select(
        "matchup_id",
        *LEAGUE_SEASON_KEY,
        "week",
        "is_playoff",
        stacked.alias(*output_cols),
    )


def actual_scores(matchups: DataFrame) -> DataFrame:
    """Return each roster's actual weekly score. If it has several matchups in a week, use the highest matchup id."""
    score = max_by("score", struct("matchup_id", "is_home"))
    scores = unpivot_matchups(matchups).filter("roster_id IS NOT NULL")
    keys = ["league_id", "roster_id", "season", "week"]
    # Repartition first: this aggregation is sort-based and would spill in a task that reads a whole file split.
    return (
        repartition_by_keys(
            scores, keys, compute_group_sizes(scores, LEAGUE_SEASON_KEY)
        )
        .groupBy(*keys)
        .agg(score.alias("actual_points"))
    )


def decided_games(matchups: DataFrame) -> DataFrame:
    """Deduplicate and unpivot the regular-season matchups that have an opponent and both scores."""
    regular_season = drop_exact_duplicates(
        matchups.filter("NOT is_playoff AND away_roster_id IS NOT NULL"), ["matchup_id"]
    )
    return unpivot_matchups(regular_season).filter(
        "score IS NOT NULL AND rival_score IS NOT NULL"
    )


def compute_standings(
    matchups: DataFrame, settings: DataFrame, defaults: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Compute regular-season standings, ranked by wins (a tie counts as half a win), then by points scored."""
    score = col("score")
    opponent_score = col("rival_score")
    records = (
        decided_games(matchups)
        .groupBy(*LEAGUE_SEASON_KEY, "roster_id")
        .agg(
            count_if(score > opponent_score).alias("wins"),
            count_if(score < opponent_score).alias("losses"),
            count_if(score == opponent_score).alias("ties"),
            round_points(F.sum(score)).alias("points_for"),
            round_points(F.sum(opponent_score)).alias("points_against"),
        )
    )
    ordering = Ordering(
        LEAGUE_SEASON_KEY,
        [-(2 * col("wins") + col("ties")), -col("points_for"), "roster_id"],
    )
    ranked = ordering.row_number(ordering.split_if_large(records), "standing")
    playoff_spots = coalesce("playoff_team_count", lit(defaults.playoff_team_count))
    return lookup_join(
        ranked,
        settings.select(*LEAGUE_SEASON_KEY, "playoff_team_count"),
        LEAGUE_SEASON_KEY,
        "left",
    ).select(
        *records.columns,
        "standing",
        (col("standing") <= playoff_spots).alias("in_playoffs"),
    )
