"""Shared training utilities: deterministic partitioning, concurrent fitting and model persistence."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from scrimmage.operators.quality import DataQualityError
from scrimmage.sources.files import read_json, write_json

Item = TypeVar("Item")
Result = TypeVar("Result")

# Below the minimum, task overhead dominates; above the maximum, a partition's vectors no longer fit in the cache.
MIN_PARTITION_ROWS = 40_000
MAX_PARTITION_ROWS = 2_000_000
# Partitions stay small up to this count, then grow to MAX_PARTITION_ROWS before more are added.
PARTITION_SOFT_LIMIT = 512
# Each tree runs two tasks per level and partition regardless of row count, and a fit trains hundreds of trees.
# To limit task overhead, add partitions one wave of tasks at a time, and only when the existing ones are full.
FIT_TASKS_PER_WAVE = 12
FIT_PARTITION_ROWS = 500_000
CONCURRENT_FITS = 6


def partition_count(df: DataFrame) -> int:
    """Return the partition count for a materialized DataFrame that is scanned repeatedly during training.

    The result is independent of the core count, so a given seed produces the same model on any machine.
    """
    row_count = df.count()
    return max(
        min(PARTITION_SOFT_LIMIT, math.ceil(row_count / MIN_PARTITION_ROWS)),
        math.ceil(row_count / MAX_PARTITION_ROWS),
        1,
    )


def fit_partition_count(row_count: int) -> int:
    """Return the partition count for a Spark ML fit on ``row_count`` rows, independent of the core count."""
    num_waves = math.ceil(row_count / (FIT_TASKS_PER_WAVE * FIT_PARTITION_ROWS))
    return min(
        math.ceil(row_count / MIN_PARTITION_ROWS), num_waves * FIT_TASKS_PER_WAVE
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], dataset_name: str
) -> DataFrame:
    """Repartition and sort ``df`` so that its layout depends only on ``keys`` and the row count.

    Spark ML samples per partition, so a fit would otherwise depend on file sizes and on rows
    that were filtered out, including the test set.
    """
    row_count = df.count()
    if row_count == 0:
        raise DataQualityError(f"there are no {dataset_name} rows")
    return df.repartition(fit_partition_count(row_count), *keys).sortWithinPartitions(
        *keys
    )


def fit_concurrently(
    spark: SparkSession, fit_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent fits in a thread pool. A single fit is a long sequence of short jobs that leaves executors idle."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), item)
            for item in items
        ]
        return [future.result() for future in futures]


def save_model(
    spark: SparkSession, folder: str, pipeline: PipelineModel, details: dict[str, Any]
) -> None:
    """Save to a new versioned subfolder, then point ``model.json`` at it so readers never see a partially written model."""
    version = f"pipeline-{uuid.uuid4().hex}"
    pipeline.write().session(spark).save(f"{folder}/{version}")
    write_json(spark, f"{folder}/model.json", {"pipeline": version, "details": details})


def load_model(
    spark: SparkSession, folder: str
) -> tuple[PipelineModel, dict[str, Any]] | None:
    """Load the latest pipeline and its details from ``folder``, or return None if no model has been saved."""
    manifest = read_json(spark, f"{folder}/model.json")
    if manifest is None:
        return None
    return (
        PipelineModel.read().session(spark).load(f"{folder}/{manifest['pipeline']}"),
        manifest["details"],
    )
