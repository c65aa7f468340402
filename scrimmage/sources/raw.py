"""Read raw input tables and create small inline configuration tables."""

from collections.abc import Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scrimmage.operators.quality import require_columns
from scrimmage.schemas import RAW_TABLE_SCHEMAS


def raw_path(raw_dir: str, table_name: str) -> str:
    return f"{raw_dir}/{table_name}.parquet"


def read_raw(
    spark: SparkSession,
    raw_dir: str,
    table_name: str,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Read a raw Parquet file or directory and cast it to its declared schema, optionally filtering by season.

    Columns are validated and cast after reading. With an explicit read schema, Spark would fill a
    missing column with nulls, and fail on a numeric column that the provider stored in a wider type.
    """
    schema = RAW_TABLE_SCHEMAS[table_name]
    raw_df = spark.read.parquet(raw_path(raw_dir, table_name))
    require_columns(raw_df, schema, table_name)
    if seasons is not None:
        raw_df = raw_df.where(col("season").isin(list(seasons)))
    return raw_df.selectExpr(
        *[f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema]
    )


def create_inline_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Using Arrow embeds the data in the plan, so Spark knows its size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
