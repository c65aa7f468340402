"""Gradient-boosted regression trees with patience-based early stopping, built on Spark ML.

Spark ML's early stopping has no patience parameter, so the ensemble is trained incrementally. Each fit adds a batch
of trees on the current residuals, sized to end around the earliest round at which early stopping could trigger.

Spark gives the first tree of every fit full weight instead of the learning rate. As a workaround, each fit after the
first includes a few sentinel rows with near-zero weight and labels so extreme that its first tree uses every level
to isolate them. That tree learns nothing about the real rows and is discarded, and the remaining trees continue
from the previous batch. The alternative, fitting one tree at a time to the residuals, takes twice as long per tree.

Spark ML has low task startup overhead but costs microseconds per row and tree. Large datasets are therefore trained
with ``binned_trees``, which applies the same split rules and produces the same Spark ML model type.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import closing
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import cycle

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from scrimmage.models import binned_trees
from scrimmage.models.binned_rows import BinnedRows, Binning
from scrimmage.sources.raw import create_inline_table
from scrimmage.workspace import materialize

# Each fit has a fixed overhead of about four trees, so very small batches are inefficient.
MIN_TREES_PER_FIT = 10

BINNED_ROWS_SETTING = "spark.scrimmage.minBinnedRows"
DEFAULT_BINNED_ROWS = 250_000
# Cap on bins per feature, since a binned task holds a whole tree level's histograms. Spark ML processes nodes in groups.
MAX_LEVEL_BINS = 2**15

WeightedTree = tuple[DecisionTreeRegressionModel, float]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Training stops after ``patience`` rounds without improvement in validation MAE."""

    learning_rate: float = 0.05
    max_depth: int = 5
    max_rounds: int = 1000
    patience: int = 50
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = 42


@dataclass(frozen=True)
class BoostingResult:
    """The result of a boosting run, with the validation MAE per round up to the stopping round and the best round.

    ``model_after`` builds the model as of a given round. ``train_errors_until`` computes the training MAE
    per round up to a given round.
    """

    model_after: Callable[[int], GBTRegressionModel]
    train_errors_until: Callable[[int], list[float]]
    val_errors: list[float]
    best_round: int


def find_early_stopping_round(
    errors: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the best round and the stopping round, both 1-based. The latter is None if early stopping has not triggered."""
    best_round = 1
    for current_round, error in enumerate(errors, start=1):
        if error < errors[best_round - 1]:
            best_round = current_round
        if current_round - best_round == patience:
            return best_round, current_round
    return best_round, None


def fit_boosted_trees(
    train: DataFrame, val: DataFrame, config: BoostingConfig
) -> BoostingResult:
    """Fit on the ``features`` and ``label`` columns of ``train``, with early stopping on ``val``.

    The last feature is reserved for sentinel rows and must be zero in every input row. No tree is fitted
    twice, and fewer than ``MIN_TREES_PER_FIT`` trees are fitted past the stopping round.
    """
    min_binned_rows = int(
        train.sparkSession.conf.get(BINNED_ROWS_SETTING, str(DEFAULT_BINNED_ROWS))
    )
    level_bins = max([config.max_bins, *_category_cardinalities(train)]) * (
        2**config.max_depth // 2
    )
    if 0 < level_bins <= MAX_LEVEL_BINS and train.count() >= min_binned_rows:
        return _boost_binned(train, val, config)
    return _boost_vectors(train, val, config)


def _next_tree_count(num_fitted: int, best_round: int, config: BoostingConfig) -> int:
    num_new_trees = max(
        best_round + config.patience - num_fitted,
        min(MIN_TREES_PER_FIT, config.patience),
    )
    return min(num_new_trees, config.max_rounds - num_fitted)


def _boost_binned(
    train: DataFrame, val: DataFrame, config: BoostingConfig
) -> BoostingResult:
    binning = Binning.fit(train, config.max_bins, config.seed)
    trees, val_errors, best_round = [], [], 1

    def model_after(rounds: int) -> GBTRegressionModel:
        return binned_trees.spark_model(train.sparkSession, trees[:rounds], binning)

    def train_errors_until(rounds: int) -> list[float]:
        with closing(BinnedRows(train, binning)) as rows:
            return binned_trees.mean_errors(rows, trees[:rounds])

    with closing(BinnedRows(train, binning)) as train_rows, closing(
        BinnedRows(val, binning)
    ) as val_rows:
        while True:
            num_new_trees = _next_tree_count(len(trees), best_round, config)
            for _ in range(num_new_trees):
                learning_rate = config.learning_rate if trees else 1.0
                trees.append(
                    binned_trees.grow(
                        train_rows,
                        config.max_depth,
                        config.min_leaf_rows,
                        learning_rate,
                    )
                )
                train_rows.update(partial(binned_trees.subtract, trees[-1:]))
            val_errors += binned_trees.mean_errors(val_rows, trees[-num_new_trees:])
            best_round, stop_round = find_early_stopping_round(
                val_errors, config.patience
            )
            if stop_round is not None or len(trees) == config.max_rounds:
                return BoostingResult(
                    model_after, train_errors_until, val_errors[:stop_round], best_round
                )
            val_rows.update(partial(binned_trees.subtract, trees[-num_new_trees:]))


def _boost_vectors(
    train: DataFrame, val: DataFrame, config: BoostingConfig
) -> BoostingResult:
    spark, original_train = train.sparkSession, train
    train = _with_sentinel_categories(train, config.max_depth).withColumn(
        "weight", lit(1.0)
    )
    estimator = GBTRegressor(
        lossType="squared",
        weightCol="weight",
        # Spark fits each tree to twice the residual, so halve the step size to get the conventional learning rate.
        stepSize=config.learning_rate / 2,
        maxDepth=config.max_depth,
        minInstancesPerNode=config.min_leaf_rows,
        maxBins=max([config.max_bins, *_category_cardinalities(train)]),
        seed=config.seed,
    )
    trees, val_errors, best_round = [], [], 1

    def model_after(rounds: int) -> GBTRegressionModel:
        return build_ensemble(spark, trees[:rounds])

    def train_errors_until(rounds: int) -> list[float]:
        return model_after(rounds).evaluateEachIteration(original_train, "absolute")

    while True:
        num_new_trees = _next_tree_count(len(trees), best_round, config)
        if trees:
            model = estimator.setMaxIter(num_new_trees + 1).fit(
                train.unionByName(_build_sentinel_rows(train, config))
            )
        else:
            model = estimator.setMaxIter(num_new_trees).fit(train)
        trees += list(zip(model.trees, model.treeWeights, strict=True))[-num_new_trees:]
        batch_model = build_ensemble(spark, trees[-num_new_trees:])
        val_errors += batch_model.evaluateEachIteration(val, "absolute")
        best_round, stop_round = find_early_stopping_round(val_errors, config.patience)
        if stop_round is not None or len(trees) == config.max_rounds:
            return BoostingResult(
                model_after, train_errors_until, val_errors[:stop_round], best_round
            )
        train, val = (_compute_residuals(df, batch_model) for df in (train, val))


def build_ensemble(
    spark: SparkSession, trees: Sequence[WeightedTree]
) -> GBTRegressionModel:
    """Build a GBT model from weighted trees. Uses Py4J because only Spark's Scala API exposes this constructor."""
    gateway = spark.sparkContext._gateway
    regression = spark._jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(spark._jvm.double, len(trees))
    for index, (tree, weight) in enumerate(trees):
        java_trees[index], weights[index] = tree._java_obj, weight
    return GBTRegressionModel(
        regression.GBTRegressionModel(
            "boosted_trees", java_trees, weights, trees[0][0].numFeatures
        )
    )


def _compute_residuals(df: DataFrame, model: GBTRegressionModel) -> DataFrame:
    return materialize(
        model.transform(df)
        .withColumn("label", expr("label - prediction"))
        .drop("prediction")
    )


def _build_sentinel_rows(train: DataFrame, config: BoostingConfig) -> DataFrame:
    """Build ``min_leaf_rows`` sentinel rows per tree level. Isolating them has a higher gain than any split of real rows.

    Labels double and alternate in sign between levels, so no split isolates two levels at once.
    All features except the reserved one are copied from real rows, so no other feature can isolate them.
    """
    row_count, sum_of_squares = train.agg(count("*"), F.sum(col("label") ** 2)).first()
    level_weight = 1e-9 * row_count
    label_scale = 2.0 ** math.ceil(
        math.log2(100 * math.sqrt((sum_of_squares + 1) / level_weight))
    )
    levels = [
        level
        for level in range(1, config.max_depth + 1)
        for _ in range(config.min_leaf_rows)
    ]
    rows = [
        (
            [*source_row.features.toArray()[:-1], level],
            label_scale * (-2) ** level,
            level_weight / config.min_leaf_rows,
        )
        for level, source_row in zip(levels, cycle(train.take(len(levels))))
    ]
    sentinel_df = create_inline_table(
        train.sparkSession, rows, "features array<double>, label double, weight double"
    )
    return sentinel_df.coalesce(1).withColumn(
        "features", array_to_vector(col("features"))
    )


def _with_sentinel_categories(df: DataFrame, num_levels: int) -> DataFrame:
    """Mark the reserved feature as categorical. Continuous splits come from a sample, which could miss the sentinel rows."""
    metadata = deepcopy(df.schema["features"].metadata)
    attributes = metadata["ml_attr"]["attrs"]
    reserved_attribute = attributes["numeric"].pop() | {
        "vals": list(map(str, range(num_levels + 1)))
    }
    attributes.setdefault("nominal", []).append(reserved_attribute)
    if not attributes["numeric"]:
        del attributes["numeric"]
    return df.withMetadata("features", metadata)


def _category_cardinalities(df: DataFrame) -> list[int]:
    """Return the cardinality of each categorical feature. Every category needs its own bin."""
    attributes = df.schema["features"].metadata["ml_attr"]["attrs"]
    return [len(attribute["vals"]) for attribute in attributes.get("nominal", [])]
