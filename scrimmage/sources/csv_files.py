"""Ingest manually created CSV files: stage them, map their columns by name, and cast their records to a schema.

Parsing operates on a DataFrame of lines (``file``, ``place``, ``line``), so a single large file can be
processed by many tasks. ``place`` is the sort key for the lines within a file.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from scrimmage.functions.csv_text import (
    is_well_quoted,
    null_if_blank,
    parse_field,
    split_fields,
)
from scrimmage.operators.joins import lookup_join
from scrimmage.schemas import get_required_columns
from scrimmage.sources.files import make_directory, qualify_path


def stage_uploads(uploads_df: DataFrame, staging_dir: str) -> None:
    """Write each upload to ``<staging_dir>/<file_id>.csv``. A retried task overwrites the same files."""
    make_directory(uploads_df.sparkSession, staging_dir)
    uri = quote(qualify_path(uploads_df.sparkSession, staging_dir), safe=":/@").replace(
        "s3a://", "s3://", 1
    )

    def write_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, text in zip(batch["file_id"], batch["csv_text"], strict=True):
                with file_system.open_output_stream(f"{root}/{file_id}.csv") as file:
                    file.write(text.as_buffer())
            yield batch.select(["file_id"])

    # Append a newline so that an empty upload still yields a line and is reported as a rejected file.
    contents_df = uploads_df.select(
        "file_id", expr(r"concat(coalesce(csv_text, ''), '\n') AS csv_text")
    )
    contents_df.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file or of all files in a directory. The text reader strips any byte-order mark."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return lines_df.hint("rebalance")


def split_upload_lines(uploads_df: DataFrame) -> DataFrame:
    """Explode each upload's ``csv_text`` into one row per line, using ``file_id`` as ``file``."""
    text = regexp_replace(coalesce("csv_text", lit("")), r"\A\x{FEFF}", "")
    lines = posexplode(split(text, r"\r?\n|\r\z")).alias("place", "line")
    return uploads_df.select(col("file_id").alias("file"), lines).hint("rebalance")


def parse_file_headers(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per file with its header, record count, and missing or extra columns relative to ``schema``."""
    is_non_empty = col("line") != ""
    expected_columns = lit(schema.names)
    first_lines_df = lines_df.groupBy("file").agg(
        F.min(when(is_non_empty, struct("place", "line"))).alias("first"),
        greatest(count_if(is_non_empty) - 1, lit(0)).alias("records"),
    )
    headers_df = first_lines_df.select(
        "file",
        "records",
        col("first.place").alias("header_place"),
        coalesce(split_fields(col("first.line")), array()).alias("header"),
    )
    return headers_df.withColumns(
        {
            "missing_columns": array_sort(array_except(expected_columns, "header")),
            "extra_columns": array_sort(array_except("header", expected_columns)),
        }
    ).withColumn("schema_ok", size("missing_columns") == 0)


def validate_records(
    lines_df: DataFrame, headers_df: DataFrame, schema: StructType
) -> DataFrame:
    """Parse and cast the records of files that have all ``schema`` columns, setting ``reason`` on invalid records.

    Columns that are not in the schema are preserved as strings in the ``extra_columns`` map.
    """
    valid_headers_df = headers_df.filter("schema_ok").select(
        "file",
        "header",
        "header_place",
        "extra_columns",
        transform(lit(schema.names), _header_index).alias("indexes"),
    )
    records_df = lookup_join(
        lines_df.filter("line != ''"), valid_headers_df, ["file"]
    ).filter("place != header_place")
    # The explode blocks predicate pushdown, so each line is split once rather than once per reference.
    split_df = records_df.withColumn(
        "fields", explode(array(split_fields(col("line"))))
    )
    schema_values = transform(
        "indexes", lambda index: null_if_blank(get("fields", index))
    )
    extra_values = transform(
        "extra_columns", lambda name: null_if_blank(get("fields", _header_index(name)))
    )
    mapped_df = split_df.withColumn("texts", explode(array(schema_values)))
    raw_values = {name: get("texts", index) for index, name in enumerate(schema.names)}
    typed_df = mapped_df.withColumns(
        {
            field.name: parse_field(raw_values[field.name], field.dataType)
            for field in schema
        }
    )

    rejection_reasons = [
        when(~is_well_quoted(col("line")), "broken_quoting"),
        when(size("fields") != size("header"), "wrong_field_count"),
        *[
            when(raw_values[name].isNull(), f"missing_{name}")
            for name in get_required_columns(schema)
        ],
        *[
            when(
                raw_values[field.name].isNotNull() & isnull(field.name),
                f"{field.name}_not_a_number",
            )
            for field in schema
            if field.dataType != StringType()
        ],
    ]
    return typed_df.select(
        "file",
        "line",
        *schema.names,
        map_from_arrays("extra_columns", extra_values).alias("extra_columns"),
        coalesce(*rejection_reasons).alias("reason"),
    )


def _header_index(name: Column) -> Column:
    return (array_position("header", name) - 1).cast("int")
