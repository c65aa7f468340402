"""Read and write the tables in a job's output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from scrimmage.sources.files import glob_paths, read_json, write_json
from scrimmage.workspace import new_workspace_path


class Output:
    """Named Parquet tables under one directory, which defaults to a new directory in the workspace.

    Every write returns a DataFrame backed by the written files, so downstream steps avoid
    recomputation. A write only overwrites tables that were created by an ``Output``.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or new_workspace_path(spark, "output")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}"

    def read(self, table_name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table_name))
            .selectExpr(*schema.names)
        )

    def write(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire table."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._claim(table_name), mode="overwrite", partitionBy=list(partition_by)
        )
        return self.read(table_name, df.schema)

    def write_partition(
        self, table_name: str, df: DataFrame, **partition_spec: int
    ) -> DataFrame:
        """Overwrite only the partition identified by ``partition_spec``."""
        partition_path = "/".join(
            f"{column}={value:d}" for column, value in partition_spec.items()
        )
        df.drop(*partition_spec).write.parquet(
            f"{self._claim(table_name)}/{partition_path}", mode="overwrite"
        )
        return self.read(table_name, df.schema).filter(
            partition_path.replace("/", " AND ")
        )

    def write_seasons(
        self, table_name: str, df: DataFrame, seasons: Sequence[int] | None = None
    ) -> DataFrame:
        """Write a table partitioned by season, overwriting the given seasons (all seasons by default)."""
        if seasons is None:
            return self.write(table_name, df, ["season"])
        previous_files = self._files_by_season(table_name, seasons)
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._claim(table_name), mode="overwrite", partitionBy="season")
        # Dynamic partition overwrite skips seasons that no longer have any rows, so clear their stale files.
        for season, current_files in self._files_by_season(table_name, seasons).items():
            if current_files and current_files == previous_files[season]:
                self.write_partition(table_name, df.limit(0), season=season)
        return self.read(table_name, df.schema).filter(
            col("season").isin(list(seasons))
        )

    def _claim(self, table_name: str) -> str:
        """Register the table under ``_tables`` and return its path. Raise if the path exists but is unregistered."""
        path = self.path(table_name)
        marker_path = self.path(f"_tables/{table_name}.json")
        if read_json(self.spark, marker_path) is None:
            if glob_paths(self.spark, self.folder, table_name):
                raise FileExistsError(
                    f"{path} exists and was not written by these jobs"
                )
            write_json(self.spark, marker_path, table_name)
        return path

    def _files_by_season(
        self, table_name: str, seasons: Sequence[int]
    ) -> dict[int, set[str]]:
        return {
            season: set(
                glob_paths(self.spark, self.path(table_name), f"season={season:d}/*")
            )
            for season in seasons
        }
