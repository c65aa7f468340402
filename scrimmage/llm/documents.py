"""Helpers for reading the documents table and normalising it for the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from scrimmage.operators.joins import lookup_join


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for every row, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def with_valid_utf8(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` with the replacement character, for steps that require valid Unicode."""
    return df.withColumn("text", make_valid_utf8("text"))


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select the same columns as ``texts``, with ``doc_id`` as a unique, non-null key."""
    return deduplicate_by_id(texts(docs))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the lexicographically greatest text for each id.

    Checks for duplicate ids first, to avoid shuffling the text when the key is already unique.
    """
    docs_with_id = docs.filter(isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs_with_id
    nested_df = docs_with_id.select("doc_id", struct("*").alias("row"))
    max_text_row = max_by("row", struct("row.text", to_json("row")))
    return nested_df.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id``, leaving the columns of ``docs`` unchanged.

    ``excluded_df`` is counted, so it should be materialised. If it is small, the text is not shuffled.
    """
    nested_df = docs.select("doc_id", struct("*").alias("row"))
    return lookup_join(
        nested_df,
        excluded_df.select("doc_id"),
        ["doc_id"],
        "left_anti",
        excluded_df.count(),
    ).select("row.*")
