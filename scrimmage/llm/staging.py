"""Intermediate tables as Parquet in the shared folder: compact, readable by column, and safe from lost executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from scrimmage.workspace import new_workspace_path, scratch_directory

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_to_disk(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new directory, by default in the workspace, and read it back.

    Upstream shuffle files are not needed once the table is materialized, so eager cleanup is enabled for the write.
    """
    spark = df.sparkSession
    path = path or new_workspace_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``stage_to_disk`` wrapper whose temporary tables are deleted when the context exits."""
    with scratch_directory(spark) as scratch_dir:
        table_ids = count()
        yield lambda df: stage_to_disk(df, f"{scratch_dir}/{next(table_ids)}")
