"""Schema validation and data quality checks.

A validation step keeps every row and adds a ``reason`` column, which is null for valid rows. Jobs then
quarantine the invalid rows or, in strict mode, fail.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when
from pyspark.sql.types import DoubleType, StringType, StructType

from scrimmage.functions.numeric import nan_to_null
from scrimmage.operators.joins import lookup_join

MAX_ERROR_EXAMPLES = 5


class DataQualityError(ValueError):
    """Raised when input fails a check that the job cannot recover from or is configured to treat as fatal."""


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> None:
    missing_cols = sorted(name for name in schema.names if name not in df.columns)
    if missing_cols:
        raise DataQualityError(
            f"table {table_name} lacks the columns {', '.join(missing_cols)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Cast the schema's columns by name and replace NaN with null. Extra columns pass through unchanged."""
    require_columns(df, schema, table_name)
    casts = {field.name: col(field.name).cast(field.dataType) for field in schema}
    double_casts = {
        field.name: nan_to_null(casts[field.name])
        for field in schema
        if field.dataType == DoubleType()
    }
    return df.withColumns(casts | double_casts)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL")


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, assuming that rows with the same key are identical.

    Duplicates are dropped map-side before the shuffle. String columns are added to the grouping key, which
    does not change the result for identical rows and lets Spark use hash aggregation instead of sorting.
    """
    string_cols = [
        field.name
        for field in df.schema
        if field.dataType == StringType() and field.name not in keys
    ]
    return df.dropDuplicates([*keys, *string_cols])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).filter("row_count > 1")


def flag_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag every row with a duplicate key as rejected, since there is no way to tell which one is correct."""
    with_counts = lookup_join(df, find_duplicate_keys(df, keys), keys, "left")
    return with_counts.withColumn(
        "reason", when(isnotnull("row_count"), "repeated_key")
    ).drop("row_count")
