"""Byte-level BPE encoding and decoding using a ranks file with one base64 token and its id per line.

Null or empty text encodes to no tokens and decodes to empty bytes. Long texts and pieces are encoded without
truncation in O(n log n) time. Rows are encoded independently, including duplicates and rows with a null id. Other
columns are ignored, and empty input returns no rows. Rank ties merge the leftmost pair first. No shuffle is required.
"""

import base64
import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, greatest, lit, substring

from scrimmage.llm.documents import texts, with_valid_utf8
from scrimmage.llm.expressions import count_where
from scrimmage.llm.tasks import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    flatten_binary,
    map_batches,
    lengths_to_offsets,
)
from scrimmage.llm.tokenization import (
    BATCH_BYTES,
    PieceCache,
    VocabularyFile,
    to_list_array,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_ENCODED_SCHEMA = "doc_id long, ids array<int>, offsets array<int>"


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode each row, returning ``doc_id``, the token ``ids`` and their starting byte ``offsets`` in the text."""
    ranks = VocabularyFile.read(docs.sparkSession, ranks_path, DEFAULT_RANKS_FILE)
    return map_batches(
        with_valid_utf8(texts(docs)), partial(_encode_batches, ranks), _ENCODED_SCHEMA
    )


def decode_tokens(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids produce no bytes, and unknown ids fail the job."""
    ranks = VocabularyFile.read(encoded_df.sparkSession, ranks_path, DEFAULT_RANKS_FILE)
    encoded_df = encoded_df.drop("decoded")
    return map_batches(
        encoded_df,
        partial(_decode_batches, ranks),
        f"{encoded_df.schema.toDDL()}, decoded binary",
    )


def decode_byte_range(
    encoded_df: DataFrame, start: Column, stop: Column, ranks_path: str | None = None
) -> DataFrame:
    """Return ``doc_id`` and bytes ``[start, stop)`` of each text, decoding only the tokens that cover that range."""
    first_token = greatest(
        count_where(col("offsets"), lambda offset: offset <= start), lit(1)
    )
    num_tokens = greatest(
        count_where(col("offsets"), lambda offset: offset < stop) - first_token + 1,
        lit(0),
    )
    sliced_df = encoded_df.select(
        "doc_id",
        F.slice("ids", first_token, num_tokens).alias("ids"),
        (start - coalesce(get("offsets", first_token - 1), lit(0))).alias("skip"),
        (stop - start).alias("length"),
    )
    requested_bytes = substring("decoded", col("skip") + 1, col("length"))
    return decode_tokens(sliced_df, ranks_path).select(
        "doc_id", requested_bytes.alias("decoded")
    )


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` so that each task uses one Python worker instead of two."""
    ranks = VocabularyFile.read(docs.sparkSession, ranks_path, DEFAULT_RANKS_FILE)
    return map_batches(
        with_valid_utf8(texts(docs)),
        lambda batches: _decode_batches(ranks, _encode_batches(ranks, batches)),
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


class _Vocabulary:
    def __init__(self, content: bytes):
        fields = content.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        self.token_bytes = np.diff(flatten_binary(self.tokens)[1])
        self.pieces = PieceCache(partial(merge_pairs, ranks))


def _encode_batches(ranks: VocabularyFile, batches: Batches) -> Batches:
    vocabulary = ranks.load(_Vocabulary)
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        ids, row_offsets = vocabulary.pieces.encode(batch["text"])
        token_offsets = lengths_to_offsets(vocabulary.token_bytes.take(ids))
        offsets = token_offsets[:-1] - np.repeat(
            token_offsets[row_offsets[:-1]], np.diff(row_offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids, row_offsets),
                "offsets": to_list_array(offsets, row_offsets),
            }
        )


def _decode_batches(ranks: VocabularyFile, batches: Batches) -> Batches:
    vocabulary = ranks.load(_Vocabulary)
    for batch in batches:
        ids = batch["ids"].flatten()
        tokens = vocabulary.tokens.take(ids)
        if tokens.null_count > ids.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = flatten_binary(tokens)
        row_offsets = lengths_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        yield batch.append_column(
            "decoded",
            to_binary_array(data, token_offsets[row_offsets]).cast(pa.binary()),
        )


def merge_pairs(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """Encode a piece as token ids, starting from single bytes and repeatedly merging the lowest-rank adjacent pair."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Doubly linked list of tokens: end_of maps start to end (0 if no token starts there); start_of maps end to start.
    end_of = [*range(1, size + 1), 0]
    start_of = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = end_of[start]
        if not middle or end_of[middle] != end:
            continue
        end_of[start], end_of[middle], start_of[end] = end, 0, start
        if start and (rank := get_rank(piece[start_of[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, start_of[start], end))
        if end < size and (rank := get_rank(piece[start : end_of[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end_of[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(end_of) if end]
