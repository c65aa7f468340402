"""Tokenize text on executors, caching the BPE merge result for each distinct pre-tokenized piece."""

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from scrimmage.llm.documents import texts, with_valid_utf8
from scrimmage.llm.pretokenize import piece_offsets
from scrimmage.llm.tasks import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    flatten_binary,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BATCH_BYTES = 1 << 18
KEY_BYTES = 24

# Maps an array of strings to their concatenated token ids and the offsets delimiting each string's ids.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Masks, indexed by piece length, that pad a cache key with 0xFF. That byte never occurs in valid UTF-8.
_KEY_PADDING = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_KEY_MULTIPLIERS = np.array(
    [0x9E37_79B9_7F4A_7C15, 0xC2B2_AE3D_27D4_EB4F, 0x1656_67B1_9E37_79F9], np.uint64
)

_worker_cache: dict[Callable, tuple[str, object]] = {}


@dataclass(frozen=True)
class VocabularyFile:
    """A tokenizer file, broadcast so that it only needs to exist on the driver."""

    content: Broadcast[bytes]
    digest: str

    @classmethod
    def read(
        cls, spark: SparkSession, path: str | None, default_name: str
    ) -> "VocabularyFile":
        """Read and broadcast the file at ``path``, which defaults to ``default_name`` under ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"pass the path of {default_name}, or set TOKENIZER_DIR to its folder"
            )
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], default_name)
        ).read_bytes()
        return cls(
            spark.sparkContext.broadcast(content), hashlib.sha256(content).hexdigest()
        )

    def load[T](self, parse: Callable[[bytes], T]) -> T:
        """Return the parsed file, cached per Python worker so that later tasks reuse it and its piece cache."""
        if _worker_cache.get(parse, ("",))[0] != self.digest:
            _worker_cache[parse] = self.digest, parse(self.content.value)
        return _worker_cache[parse][1]


class PieceCache:
    """A caching encoder that splits texts into pieces and calls ``merge`` only on cache misses.

    The cache is a fixed-size, direct-mapped hash table with vectorized lookups. Pieces of up to ``KEY_BYTES``
    bytes are keyed by their content, and a collision evicts the existing entry.
    """

    def __init__(self, merge: Callable[[bytes], list[int]], slot_bits: int = 21):
        self._merge = merge
        self._shift = 64 - slot_bits
        # Each entry is four 64-bit words: three for the key, and one packing the pool offset and count of its ids.
        self._table = np.zeros((1 << slot_bits, 4), np.uint64)
        self._pool = np.empty(4 << slot_bits, np.int32)
        self._used = 0

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-string offsets. Implements ``Encoder``."""
        data, text_offsets = flatten_binary(strings)
        self._make_room(len(data))
        offsets = piece_offsets(data, text_offsets)
        lengths = np.diff(offsets)
        padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
        keys = (
            np.ndarray(len(data), f"V{KEY_BYTES}", padded, strides=1)[offsets[:-1]]
            .view(np.uint64)
            .reshape(-1, 3)
        )
        keys |= _KEY_PADDING.take(lengths, axis=0, mode="clip")
        slots = (keys @ _KEY_MULTIPLIERS >> self._shift).view(np.int64)
        entries = self._table.take(slots, axis=0)
        pool_refs = entries[:, 3].astype(np.int64)
        key_diff = (
            (entries[:, 0] ^ keys[:, 0])
            | (entries[:, 1] ^ keys[:, 1])
            | (entries[:, 2] ^ keys[:, 2])
        )
        misses = np.flatnonzero(
            (key_diff != 0) | (pool_refs == 0) | (lengths > KEY_BYTES)
        )

        pool_refs[misses] = self._merge_into_pool(
            to_binary_array(data, offsets).take(misses)
        )
        cacheable = misses[lengths[misses] <= KEY_BYTES]
        self._table[slots[cacheable]] = np.column_stack(
            [keys[cacheable], pool_refs[cacheable].view(np.uint64)]
        )
        counts = pool_refs & 0xFFFF_FFFF
        ids = self._pool.take(concat_ranges(pool_refs >> 32, counts))
        return ids, lengths_to_offsets(counts)[np.searchsorted(offsets, text_offsets)]

    def _make_room(self, max_new_ids: int) -> None:
        """Clear the cache if adding ``max_new_ids`` ids would overflow the pool."""
        if self._used + max_new_ids > len(self._pool):
            self._table.fill(0)
            self._pool, self._used = (
                np.empty(max(self._table.size, max_new_ids), np.int32),
                0,
            )

    def _merge_into_pool(self, pieces: pa.Array) -> np.ndarray:
        dict_encoded = pieces.dictionary_encode()
        ids, counts = array("i"), array("q")
        for piece_ids in map(
            self._merge, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ):
            ids.fromlist(piece_ids)
            counts.append(len(piece_ids))
        starts = self._used + lengths_to_offsets(counts)
        self._pool[starts[0] : starts[-1]], self._used = ids, starts[-1]
        return (starts[:-1] << 32 | np.asarray(counts)).take(
            dict_encoded.indices.to_numpy()
        )


def library_encoder(content: bytes) -> Encoder:
    """Build an encoder that matches the ``tokenizers`` library. Special token strings are encoded as ordinary text.

    Plain byte-level tokenizers never merge across pieces, so their results are cached per distinct piece.
    All other tokenizers encode the full texts.
    """
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(json.loads(content)):
        tokenize = tokenizer.model.tokenize
        alphabet = _byte_alphabet()

        def merge(piece: bytes) -> list[int]:
            return [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(piece, "strict", alphabet)[0]
                )
            ]

        return PieceCache(merge).encode

    def encode(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = tokenizer.encode_batch_fast(
            strings.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            (token for encoding in encodings for token in encoding.ids), np.int32
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    return encode


def tokenize(
    docs: DataFrame,
    end_id: int,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each row's text, append ``end_id`` and return ``doc_id``, ``n_tokens`` and optionally ``ids``."""
    vocabulary = VocabularyFile.read(
        docs.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )

    def encode_batches(batches: Batches) -> Batches:
        encode = vocabulary.load(library_encoder)
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = append_end_id(*encode(batch["text"]), end_id)
            columns = {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
            yield pa.record_batch(
                columns | ({"ids": to_list_array(ids, offsets)} if with_ids else {})
            )

    schema = "doc_id long, n_tokens long" + ", ids array<int>" * with_ids
    return map_batches(with_valid_utf8(texts(docs)), encode_batches, schema)


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values, pa.int32())
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not config["model"].get("dropout")
        and all(token["special"] for token in config["added_tokens"])
    )


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode table: printable non-space bytes map to themselves, the rest to code points from 256."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return "".join(
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    )
