"""Predict which position an opponent drafts next, using a classifier trained on recorded drafts."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    transform,
)

from scrimmage.functions.slots import POSITION_COUNT_COLUMNS
from scrimmage.models.training import repartition_deterministically
from scrimmage.operators.drafts import (
    position_counts_before_pick,
    valid_picks,
    with_draft_round,
    with_position_counts,
    with_position,
)
from scrimmage.operators.joins import lookup_join
from scrimmage.operators.ordering import compute_group_sizes
from scrimmage.operators.partitions import repartition_by_keys
from scrimmage.rules import LINEUP_POSITIONS
from scrimmage.schemas import PICK_KEY, ROSTER_KEY
from scrimmage.workspace import materialize

PICK_FEATURES = ("pick", "draft_round", "team_count", *POSITION_COUNT_COLUMNS.values())

# Smoothing: this probability mass is spread uniformly over the positions so that none gets zero probability.
SURPRISE_THRESHOLD = 0.005


def build_pick_decisions(picks: DataFrame, players: DataFrame) -> DataFrame:
    """Return each valid pick at a lineup ``position``, with the roster's position counts before that pick."""
    draft_sizes = compute_group_sizes(picks, ["draft_id"])
    picks_with_position = with_position(
        valid_picks(picks, draft_sizes), players
    ).select(*PICK_KEY, *ROSTER_KEY, "position")
    # Normal-sized drafts stay in one partition from here on, so the join and the window share a shuffle.
    join_fn = lookup_join if draft_sizes.oversized else DataFrame.join
    picks_with_round = with_draft_round(
        repartition_by_keys(picks_with_position, ["draft_id"], draft_sizes),
        picks,
        join_fn,
    )
    decisions = with_position_counts(picks_with_round, draft_sizes).withColumns(
        position_counts_before_pick()
    )
    return decisions.filter(col("position").isin(*LINEUP_POSITIONS))


def fit_pick_model(
    train: DataFrame, trees: int = 20, max_depth: int = 8, seed: int = 42
) -> PipelineModel:
    """Fit a random forest on the output of ``build_pick_decisions``.

    The features are low-cardinality counts, so identical decisions are first aggregated into one weighted row,
    making the forest's training cost nearly independent of input size. Bootstrapping would drop or duplicate
    entire groups of decisions, so it is disabled and the trees differ only through feature subsampling.
    """
    label = array_position(lit(list(LINEUP_POSITIONS)), col("position")) - 1.0
    # Declare all six classes in the metadata, in case one is missing from the training data.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(LINEUP_POSITIONS)}}
    group_keys = [*PICK_FEATURES, "position"]
    decision_counts = repartition_deterministically(
        materialize(train.groupBy(*group_keys).count()), group_keys, "train"
    )
    assembler = VectorAssembler(inputCols=list(PICK_FEATURES), outputCol="features")
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=20,
        weightCol="count",
        bootstrap=False,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    features_df = assembler.transform(decision_counts).select(
        "features", "count", label.alias("label", metadata=label_metadata)
    )
    return PipelineModel([assembler, forest.fit(features_df)])


def predict_positions(model: PipelineModel, decisions: DataFrame) -> DataFrame:
    """Return the actual position, predicted position and per-position probabilities for each pick."""
    min_probability = SURPRISE_THRESHOLD / len(LINEUP_POSITIONS)
    probabilities = transform(
        vector_to_array("probability"),
        lambda p: min_probability + p * (1 - SURPRISE_THRESHOLD),
    )
    predicted_index = array_position("shares", array_max("shares")).cast("int")
    return (
        model.transform(decisions)
        .withColumn("shares", probabilities)
        .select(
            *PICK_KEY,
            col("position").alias("actual_position"),
            element_at(lit(list(LINEUP_POSITIONS)), predicted_index).alias(
                "predicted_position"
            ),
            *[
                col("shares")[index].alias(f"p_{name.lower()}")
                for index, name in enumerate(LINEUP_POSITIONS)
            ],
        )
    )
