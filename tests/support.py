"""Shared test helpers: Spark sessions, DuckDB views over Parquet files, and table comparison."""

import os
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scrimmage.session import build_session


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def get_local_session() -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("scrimmage-tests", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} instead of {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = (
            pc.is_null(actual_col).to_numpy() == pc.is_null(expected_col).to_numpy()
        )
        if pa.types.is_floating(actual_col.type):
            matches &= np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~matches)[:2]
        assert (
            not mismatches.size
        ), f"{name}: {actual.take(mismatches).to_pylist()} instead of {expected.take(mismatches).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def create_df(spark: SparkSession, schema: StructType | str, *rows: dict) -> DataFrame:
    """Create a DataFrame from dictionaries. Omitted columns are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of ``df`` (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
