"""Length-bucketed batching under a token budget, with bucket boundaries chosen to minimise padding."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from scrimmage.llm.documents import select_unique_texts
from scrimmage.llm.expressions import count_where
from scrimmage.llm.staging import stage_to_disk
from scrimmage.llm.tasks import lengths_to_offsets
from scrimmage.llm.tokenization import tokenize
from scrimmage.operators.ordering import with_row_number

END_OF_TEXT = 50256


@dataclass(frozen=True)
class PackingConfig:
    """Limits on sequence length, the number of length buckets, and tokens per batch (including padding)."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "packing needs a bucket, and a max_length between 1 and the token budget"
            )


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
    end_id: int = END_OF_TEXT,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise the documents and batch them with ``assign_sequence_batches``.

    ``with_ids`` adds each sequence's unpadded ``input_ids``. ``end_id`` is appended to every text, so a
    null or empty text yields a one-token sequence. Long texts are split into several sequences, not
    truncated. Rows with a null id are dropped, and rows with the same id are treated as one document.
    Other columns are ignored, and empty input returns no rows.
    """
    tokens = stage_to_disk(
        tokenize(select_unique_texts(docs), end_id, tokenizer_path, with_ids)
    )
    assignments = assign_sequence_batches(tokens, config)
    if not with_ids:
        return assignments
    chunks = transform(
        _chunk_indices(config),
        lambda chunk_index: _chunk_token_ids(chunk_index, config.max_length),
    )
    return assignments.join(
        tokens.select("doc_id", posexplode(chunks).alias("piece", "input_ids")),
        ["doc_id", "piece"],
    )


def assign_sequence_batches(
    doc_lengths: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split documents into sequences and return one row per sequence with its bucket and batch.

    The input must have a unique ``doc_id`` and its ``n_tokens``. In the output, ``piece`` is the chunk
    index within the document, covering ``n_tokens`` tokens from ``token_start``. ``padded_length`` is the
    length of the sequence's ``bucket``; ``batch_id`` and ``batch_row`` are both consecutive from 0.
    All batches are full except the last in each bucket. Within a bucket, sequences are ordered by a
    seeded hash, even when their lengths are equal, and row numbering for a large bucket is spread over
    multiple tasks. Documents with no tokens produce no rows.
    """
    token_start = col("piece").cast("long") * config.max_length
    sequences = (
        doc_lengths.filter("n_tokens > 0")
        .select("doc_id", "n_tokens", explode(_chunk_indices(config)).alias("piece"))
        .select(
            "doc_id",
            "piece",
            token_start.alias("token_start"),
            least(col("n_tokens") - token_start, lit(config.max_length)).alias(
                "n_tokens"
            ),
        )
    )
    # Safe to collect: the histogram has at most max_length rows.
    lengths, counts = (
        np.array(sorted(sequences.groupBy("n_tokens").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    boundaries = optimal_bucket_boundaries(lengths, counts, config.buckets)
    bucket_counts = np.diff(
        lengths_to_offsets(counts)[np.searchsorted(lengths, boundaries, "right")],
        prepend=0,
    )
    batch_sizes = config.token_budget // boundaries
    batch_offsets = lengths_to_offsets(-(-bucket_counts // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return _long_array_literal(values)[col("bucket")]

    bucketed = sequences.withColumn(
        "bucket",
        count_where(
            _long_array_literal(boundaries), lambda boundary: boundary < col("n_tokens")
        ),
    )
    sort_keys = [xxhash64(lit(config.seed), "doc_id", "piece"), "doc_id", "piece"]
    row_index = col("number") - 1
    return with_row_number(bucketed, ["bucket"], sort_keys, "number").select(
        *bucketed.columns,
        lookup_by_bucket(boundaries).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets)
            + call_function("div", row_index, lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (row_index % lookup_by_bucket(batch_sizes)).alias("batch_row"),
    )


def build_padded_batches(sequences: DataFrame, pad_id: int = END_OF_TEXT) -> DataFrame:
    """Aggregate sequences into one row per batch, with ``doc_ids``, ``lengths`` and a padded ``input_ids`` matrix."""
    padding = array_repeat(
        lit(pad_id), (col("padded_length") - col("n_tokens")).cast("int")
    )
    # The token budget bounds the size of each collected list.
    rows = sort_array(
        collect_list(struct("batch_row", "doc_id", "n_tokens", "input_ids"))
    )
    batches = sequences.withColumn("input_ids", concat("input_ids", padding)).groupBy(
        "batch_id", "padded_length"
    )
    return batches.agg(rows.alias("rows")).selectExpr(
        "batch_id",
        "padded_length",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.input_ids",
    )


def optimal_bucket_boundaries(
    lengths: np.ndarray, counts: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the bucket boundaries that minimise padding for a histogram of ascending ``lengths``.

    Uses dynamic programming: ``cost[k, j]`` is the minimum token count, including padding, for the j
    shortest lengths in k buckets. Ties are broken in favour of the lower boundary.
    """
    num_buckets = min(num_buckets, len(lengths))
    cumulative_counts = lengths_to_offsets(counts)
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        backpointers[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    boundaries, end = [], len(lengths)
    for bucket in range(num_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return np.array(boundaries[::-1], np.int64)


def _chunk_indices(config: PackingConfig) -> Column:
    return sequence(lit(0), expr(f"int((n_tokens - 1) div {config.max_length:d})"))


def _chunk_token_ids(chunk_index: Column, max_length: int) -> Column:
    return F.slice("ids", chunk_index * max_length + 1, max_length)


def _long_array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<long>")
