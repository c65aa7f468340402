"""A drafting policy learned offline from recorded drafts.

The state is the roster's composition, the action is the position it drafts next, and the reward is its
backtested season score minus the mean of its draft. The policy imitates the recorded picks, each
weighted by ``exp(reward / temperature)``: reward-weighted regression (Peters and Schaal, 2007) in
tabular form. It favors the actions of high-reward rosters, never takes an unobserved action,
and is fitted with a single aggregation over the picks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    first,
    inline,
    least,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
)

from scrimmage.functions.slots import POSITION_COUNT_COLUMNS
from scrimmage.models.training import fit_concurrently
from scrimmage.operators.drafts import ROOM_KEYS
from scrimmage.operators.joins import lookup_join
from scrimmage.rules import DEFAULT_LEAGUE, FLEX_POSITIONS, LINEUP_POSITIONS, League
from scrimmage.schemas import ROSTER_KEY
from scrimmage.workspace import materialize

STATE_COLUMNS = ("roster_pick_no", *POSITION_COUNT_COLUMNS.values())


@dataclass(frozen=True)
class PolicySettings:
    """Hyperparameters that control how far the policy deviates from the recorded picks.

    A roster ``temperature`` points above its draft mean has e times the weight of an average one. Weights are
    clipped at ``exp(max_log_weight)`` to limit the effect of outliers. Each state is smoothed with ``prior_picks``
    pseudo-counts from all rosters at the same ``roster_pick_no``, so that rare states do not overfit.
    """

    temperature: float = 150.0
    prior_picks: float = 50.0
    max_log_weight: float = 3.0


DEFAULT_POLICY = PolicySettings()
POLICY_GRID = tuple(
    PolicySettings(temperature, prior_picks)
    for temperature in (150.0, 75.0, 300.0)
    for prior_picks in (50.0, 500.0)
)


def state_limits(league: League) -> dict[str, int]:
    """Return the cap for each state column: roster size for the pick number, and eligible starting slots plus one per position.

    The caps bound the size of the policy table regardless of input size.
    """
    slots = league.roster_slots
    limits = {"roster_pick_no": sum(slots.values()) + league.bench_size}
    for position, column in POSITION_COUNT_COLUMNS.items():
        limits[column] = (
            slots.get(position, 0)
            + slots.get("FLEX", 0) * (position in FLEX_POSITIONS)
            + 1
        )
    return limits


def build_rewarded_decisions(
    decisions: DataFrame, season_points: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Return the rows from ``build_pick_decisions`` with capped ``STATE_COLUMNS`` and the roster's ``reward``."""
    rosters = lookup_join(
        decisions.select("draft_id", *ROSTER_KEY).distinct(),
        season_points,
        ROSTER_KEY,
        "left",
    ).fillna(0.0)
    means = rosters.groupBy(*ROOM_KEYS).agg(avg("season_points").alias("draft_mean"))
    rewards = lookup_join(rosters, means, ROOM_KEYS).selectExpr(
        *ROOM_KEYS, "roster_id", "season_points - draft_mean AS reward"
    )
    capped_state = [
        least(col(column), lit(limit)).alias(column)
        for column, limit in state_limits(league).items()
    ]
    return lookup_join(
        decisions.select("draft_id", *ROSTER_KEY, *capped_state, "position"),
        rewards,
        [*ROOM_KEYS, "roster_id"],
    )


def fit_policy(
    decisions: DataFrame, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Estimate pick probabilities per state and position for the managers (``recorded_share``) and the policy (``policy_share``).

    ``is_choice`` flags the policy's most probable position in each state.
    """
    prior_picks = settings.prior_picks
    weight = exp(
        least(col("reward") / settings.temperature, lit(settings.max_log_weight))
    )
    actions = [
        struct(
            lit(position).alias("position"),
            count_if(col("position") == position).alias("picks"),
            avg(when(col("position") == position, col("reward"))).alias("mean_reward"),
            F.sum(when(col("position") == position, weight).otherwise(0.0)).alias(
                "weight"
            ),
        )
        for position in LINEUP_POSITIONS
    ]
    action_stats = (
        decisions.groupBy(*STATE_COLUMNS)
        .agg(array(*actions).alias("actions"))
        .select(*STATE_COLUMNS, inline("actions"))
    )
    state_window = Window.partitionBy(*STATE_COLUMNS)
    pick_window = Window.partitionBy("roster_pick_no")

    def smoothed_share(column: str) -> Column:
        prior_share = F.sum(column).over(
            Window.partitionBy("roster_pick_no", "position")
        ) / F.sum(column).over(pick_window)
        return (col(column) + prior_picks * prior_share) / (
            F.sum(column).over(state_window) + prior_picks
        )

    shares = action_stats.withColumns(
        {
            "recorded_share": smoothed_share("picks"),
            "policy_share": smoothed_share("weight"),
        }
    ).drop("weight")
    return shares.withColumn(
        "is_choice",
        row_number().over(state_window.orderBy(desc("policy_share"), "position")) == 1,
    )


def evaluate_policy(policy: DataFrame, decisions: DataFrame) -> DataFrame:
    """Estimate the policy's gain in points over the recorded rosters per season, using off-policy evaluation.

    Uses self-normalized importance sampling: each roster's reward is weighted by the likelihood ratio of its
    picks under the policy versus the managers. In unseen states the policy is assumed to match the
    managers. ``effective_rosters`` is the effective sample size. ``standard_error`` uses the
    delta method and assumes that rosters are independent.
    """
    log_ratio = log(try_divide("policy_share", "recorded_share"))
    # Materialize and count the small policy table so the join can broadcast it instead of shuffling the decisions.
    shares = materialize(
        policy.select(*STATE_COLUMNS, "position", "policy_share", "recorded_share")
    )
    rosters = (
        lookup_join(
            decisions, shares, [*STATE_COLUMNS, "position"], "left", shares.count()
        )
        .groupBy("draft_id", *ROSTER_KEY)
        .agg(
            first("reward").alias("reward"),
            exp(coalesce(F.sum(log_ratio), lit(0.0))).alias("ratio"),
        )
    )
    season_stats = rosters.groupBy("season").agg(
        count("*").alias("rosters"),
        F.sum("ratio").alias("total_ratio"),
        avg("reward").alias("recorded_mean"),
        expr("try_divide(sum(ratio * reward), sum(ratio)) AS policy_mean"),
    )
    influence = "try_divide(ratio, total_ratio) * (reward - policy_mean) - (reward - recorded_mean) / rosters"
    return (
        lookup_join(rosters, season_stats, ["season"])
        .groupBy("season", "rosters")
        .agg(
            expr(
                "try_divide(pow(sum(ratio), 2), sum(ratio * ratio)) AS effective_rosters"
            ),
            expr("first(policy_mean - recorded_mean) AS estimated_gain"),
            expr(f"sqrt(sum(pow({influence}, 2))) AS standard_error"),
        )
    )


def tune_policy_settings(
    train: DataFrame, val: DataFrame, grid: Sequence[PolicySettings] = POLICY_GRID
) -> PolicySettings:
    """Grid search for the settings that, fitted on ``train``, maximize estimated gain minus standard error on ``val``.

    ``val`` should cover a single season. If it is empty or scores tie, the earliest settings in ``grid`` are returned.
    """

    def compute_gain_lower_bound(settings: PolicySettings) -> float:
        estimates = evaluate_policy(fit_policy(train, settings), val)
        return (
            estimates.agg(
                F.round(F.max(expr("estimated_gain - standard_error")), 6)
            ).first()[0]
            or 0.0
        )

    if len(grid) == 1:
        return grid[0]
    scores = fit_concurrently(train.sparkSession, compute_gain_lower_bound, grid)
    return grid[scores.index(max(scores))]
