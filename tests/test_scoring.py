import pytest
from pyspark.sql.functions import col

from scrimmage.functions.numeric import error_metrics, round_for_report
from scrimmage.functions.scoring import tiered_points, offense_stats, weighted_points
from scrimmage.operators.points import dst_points, kicker_points
from scrimmage.plans import scoring
from scrimmage.rules import (
    DEFENSE_WEIGHTS,
    KICKER_WEIGHTS,
    OFFENSE_STATS,
    POINTS_ALLOWED_TIERS,
    SCORING_FORMATS,
    YARDS_ALLOWED_TIERS,
)
from scrimmage.schemas import RAW_TABLE_SCHEMAS
from scrimmage.sources.raw import create_inline_table
from tests.support import records, create_df

FULL_STAT_LINE = dict(zip(OFFENSE_STATS, (250, 2, 1, 30, 1, 4, 45, 1, 1, 1, 1)))
STAT_SCHEMA = ", ".join(f"{stat} double" for stat in OFFENSE_STATS)


@pytest.mark.parametrize(
    ("scoring_format", "points"),
    [("full_ppr", 45.5), ("half_ppr", 43.5), ("standard", 41.5)],
)
def test_weighted_points_applies_all_offense_weights(spark, scoring_format, points):
    game = create_df(spark, STAT_SCHEMA, FULL_STAT_LINE)
    assert records(game.select(weighted_points(SCORING_FORMATS[scoring_format]))) == [
        (points,)
    ]


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_missing_stat_yields_null_points_even_with_zero_weight(spark, missing):
    game = create_df(spark, STAT_SCHEMA, {**FULL_STAT_LINE, "receptions": missing})
    assert records(game.select(weighted_points(SCORING_FORMATS["standard"]))) == [
        (None,)
    ]


def test_only_composite_stats_treat_null_as_zero(spark):
    raw_stats = create_df(
        spark,
        RAW_TABLE_SCHEMAS["raw_stats"],
        {"sack_fumbles_lost": 1, "receiving_fumbles_lost": 1},
    )
    stats = raw_stats.withColumns(offense_stats())
    assert records(stats, "fumbles_lost", "two_pt_conversions", "pass_yds") == [
        (2, 0, None)
    ]


def test_kicker_points_use_distance_based_or_custom_weights(spark):
    kicker_stats = create_df(
        spark,
        RAW_TABLE_SCHEMAS["kicker_stats"],
        dict(zip(KICKER_WEIGHTS, (3, 1, 1, 1, 1, 1, 2))),
    )
    assert records(kicker_points(kicker_stats), "kicker_points") == [(19,)]
    assert records(
        kicker_points(kicker_stats, {"pat_made": 2, "pat_missed": -1}), "kicker_points"
    ) == [(5,)]


def test_dst_points_sum_events_and_points_and_yards_allowed_tiers(spark):
    events = dict.fromkeys(DEFENSE_WEIGHTS, 0) | {
        "sack": 3,
        "interception": 1,
        "interception_return_td": 1,
    }
    game = create_df(
        spark,
        RAW_TABLE_SCHEMAS["team_stats"],
        {**events, "points_allowed": 10, "total_yards_allowed": 310},
    )
    assert records(dst_points(game), "dst_points") == [(14,)]
    assert records(
        dst_points(game, {"sack": 2}, [(0, 10)], [(0, 1), (311, 9)]), "dst_points"
    ) == [(17,)]


@pytest.mark.parametrize(
    ("ladder", "steps"),
    [
        (
            POINTS_ALLOWED_TIERS,
            {0: 5, 6: 4, 13: 3, 17: 1, 27: 0, 34: -1, 45: -3, 99: -5},
        ),
        (
            YARDS_ALLOWED_TIERS,
            {
                99: 5,
                199: 3,
                299: 2,
                349: 0,
                399: -1,
                449: -3,
                499: -5,
                549: -6,
                900: -7,
            },
        ),
    ],
)
def test_tiered_points_maps_every_value_to_its_tier(spark, ladder, steps):
    values = spark.range(-1, max(steps) + 1)
    expected = [
        (value, steps[min(bound for bound in steps if bound >= value)])
        for value in range(max(steps) + 1)
    ]
    assert records(values.select("id", tiered_points(col("id"), ladder))) == [
        (-1, None),
        *expected,
    ]


def test_scoring_formats_accepts_custom_weights_table(spark, small_dir):
    weights = create_inline_table(
        spark,
        [("catches", "receptions", 1.0)],
        "scoring_format string, stat string, weight double",
    )
    ranked = scoring.scoring_formats(
        spark, small_dir, format_weights=weights
    ).toPandas()
    assert set(ranked.scoring_format) == {"catches"}
    assert (ranked.total_points % 1 == 0).all()
    assert (
        ranked.groupby("season").total_points.rank(method="min", ascending=False)
        == ranked.overall_rank
    ).all()


@pytest.mark.parametrize(
    ("misses", "rmse"), [([2, -2, 2, 2, 2], 2.0), ([0, 0, 0, 0, 10], 20**0.5)]
)
def test_rmse_penalizes_outliers_when_mae_is_equal(spark, misses, rmse):
    forecasts = create_inline_table(
        spark, [(error, 0) for error in misses], "projected double, actual double"
    )
    assert tuple(
        forecasts.agg(*error_metrics("projected", "actual")).first()
    ) == pytest.approx((2.0, rmse))


def test_reports_round_half_to_even(spark):
    values = create_inline_table(
        spark, [(2.125,), (2.1250000001,), (2.135,), (2.1251,)], "value double"
    )
    assert records(values.select(round_for_report("value"))) == [
        (2.12,),
        (2.12,),
        (2.13,),
        (2.14,),
    ]
