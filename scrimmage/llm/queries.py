"""Jobs that each apply one operator to the whole ``documents`` table and report per-document results.

Large outputs are reported as digests, so that two runs, or two systems, can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from scrimmage.llm.bpe import encode_and_decode
from scrimmage.llm.documents import select_unique_texts, read_documents
from scrimmage.llm.exact_dedup import find_exact_duplicates
from scrimmage.llm.packing import pack_documents
from scrimmage.llm.quality import evaluate_quality
from scrimmage.llm.secret_scan import SECRET_KINDS, scan_secrets
from scrimmage.llm.sentence_dedup import remove_repeated_sentences
from scrimmage.llm.sharding import ShardedCorpus
from scrimmage.llm.simhash import find_near_duplicates
from scrimmage.llm.suffix_dedup import remove_repeated_substrings
from scrimmage.llm.token_store import TokenStore

# DuckDB reference query that the tests compare ``grace_hash_dedup`` against.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and line counts, and whether it passes the quality rules."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *evaluated.drop(*leading_cols).columns
    ).withColumn("failed_rules", concat_ws(",", "failed_rules"))


def grace_hash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the id of the document retained from its group of exact duplicates."""
    docs = read_documents(spark, data_dir)
    digests = select_unique_texts(docs).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def virtual_slot_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shard_count: int = 24,
) -> DataFrame:
    """Write the documents to shards of similar byte size, and return each one's shard and position (``slot``)."""
    corpus = ShardedCorpus(spark, output_dir)
    version = corpus.write(read_documents(spark, data_dir), shard_count).version
    return corpus.read(version).select(
        "doc_id",
        "size",
        crc32("text").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(version).alias("map_version"),
    )


def markov_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, including both fixed-pattern matches and random-looking strings."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    pattern_kinds = SECRET_KINDS[:-1]
    return scan_secrets(read_documents(spark, data_dir), with_names=True).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def grammar_token_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all token ids to compressed shards, then read them back and summarise each document."""
    store = TokenStore(spark, output_dir)
    store.write(read_documents(spark, data_dir), end_id)
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its group of near-duplicates."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document's tokens into sequences, and assign each sequence a length bucket and batch position."""
    return pack_documents(read_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode the ids back to text."""
    return encode_and_decode(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing the sentence spans that occur earlier in the corpus."""
    deduplicated = remove_repeated_sentences(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_sentences", size("removed").cast("long").alias("n_removed"), "text"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 100-byte substrings that also start earlier in the corpus."""
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
