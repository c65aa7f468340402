"""Size partitions by row count so that per-task memory stays bounded as the data grows.

Spark sizes file splits and shuffle partitions by compressed bytes. These tables compress by 10x or more,
so a default-sized task holds millions of rows in its hash table or sort buffer and spills.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrimmage.operators.ordering import GroupSizes, compute_group_sizes

TASK_ROWS_SETTING = "spark.scrimmage.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Spark skips the shuffle sort up to this many partitions, so let tasks grow by up to MAX_TASK_GROWTH before adding more.
UNSORTED_PARTITIONS = 200
MAX_TASK_GROWTH = 4


def get_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for ``num_rows``: one for small inputs, otherwise at least one per core."""
    target_partitions = math.ceil(
        num_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if target_partitions <= 1:
        return 1
    num_partitions = max(
        min(target_partitions, UNSORTED_PARTITIONS),
        math.ceil(target_partitions / MAX_TASK_GROWTH),
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], group_sizes: GroupSizes | None = None
) -> DataFrame:
    """Hash-partition into bounded-size partitions so that aggregations and windows on ``keys`` need no further shuffle.

    Triggers one count job unless ``group_sizes`` is given. Small inputs are returned unchanged. So are skewed
    inputs with a group too large for one task, which are better reduced by partial aggregation before the shuffle.
    """
    group_sizes = group_sizes or compute_group_sizes(df, keys)
    num_partitions = get_num_partitions(df.sparkSession, group_sizes.rows)
    return (
        df
        if num_partitions == 1 or group_sizes.oversized
        else df.repartition(num_partitions, *keys)
    )
