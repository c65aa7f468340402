"""Pipeline that turns raw documents into training batches: filter, deduplicate, redact and pack.

Each stage takes a session, the previous stage's output and the input data directory. Each result is checkpointed
as Parquet in shared storage and read back, so losing an executor recomputes at most one stage.

All stages handle edge cases consistently. Null text is treated as empty, long texts are not truncated, and empty
input produces empty output. All columns pass through unchanged, regardless of names or nulls, until packing
replaces them. Both deduplication stages and packing drop rows with a null id and keep one row per id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from scrimmage.llm.documents import read_documents
from scrimmage.llm.exact_dedup import drop_exact_duplicates
from scrimmage.llm.packing import pack_documents
from scrimmage.llm.quality import drop_low_quality
from scrimmage.llm.secret_scan import redact_secrets
from scrimmage.llm.simhash import drop_near_duplicates
from scrimmage.llm.staging import scratch_tables, stage_to_disk
from scrimmage.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with no text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of SimHash matches (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all documents and updating ``n_chars`` for modified texts."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each sequence with its ids, length bucket and batch position."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the result to ``output_dir``, which must not exist yet."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return stage_to_disk(final_stage(spark, docs, sf_dir), output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input, args.output)


if __name__ == "__main__":
    main()
