"""Store a tokenized corpus as a single token stream in grammar-compressed shards with random access."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scrimmage.llm.documents import select_unique_texts
from scrimmage.llm.grammar import Grammar, compress
from scrimmage.llm.tasks import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    map_batches,
    lengths_to_offsets,
)
from scrimmage.llm.tokenization import (
    BATCH_BYTES,
    DEFAULT_TOKENIZER,
    VocabularyFile,
    library_encoder,
    append_end_id,
    with_valid_utf8,
)
from scrimmage.operators.joins import lookup_join
from scrimmage.sources.files import read_json, write_json
from scrimmage.workspace import new_workspace_path

DEFAULT_SHARD_TOKENS = 1 << 17
FORMAT_VERSION = "re-pair/1"

_SHARD_SCHEMA = """
    part int, part_offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    terminals int, symbol_bytes int, sequence binary, rules binary, rule_lengths binary
"""


class TokenStore:
    """A directory containing ``shards`` (a Parquet table with one grammar per row) and ``manifest.json`` (written last).

    Documents never span shards. ``sequence`` and ``rules`` are little-endian unsigned integers of
    ``symbol_bytes`` bytes; ``rule_lengths`` uses four bytes. Each task writes one partition (``part``) covering a
    ``doc_id`` range. Shards store their offset within the partition, and the manifest stores each partition's
    offset in the stream.

    Null or empty texts are stored as just the end id. Long texts are not split and produce a larger shard.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``. Other columns are
    ignored, and empty input produces an empty store.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_workspace_path(spark, "tokens")

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        shard_tokens: int = DEFAULT_SHARD_TOKENS,
    ) -> None:
        """Tokenize each text, append ``end_id`` and write in ascending ``doc_id`` order. Never overwrites existing data."""
        vocabulary = VocabularyFile.read(self.spark, tokenizer_path, DEFAULT_TOKENIZER)

        def encode_partition(batches: Batches) -> Batches:
            part_offset = 0
            for documents in _group_into_shards(
                _encode_documents(batches, vocabulary, end_id), shard_tokens
            ):
                yield (
                    shard := _build_shard_row(
                        TaskContext.get().partitionId(), part_offset, documents
                    )
                )
                part_offset += shard["n_tokens"][0].as_py()

        sorted_docs = (
            select_unique_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        shards = map_batches(
            with_valid_utf8(sorted_docs), encode_partition, _SHARD_SCHEMA
        )
        # Rows are large, so use small row groups to limit buffer memory in readers and writers.
        shards.write.options(
            **{"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 4}
        ).parquet(f"{self.folder}/shards", compression="zstd")
        part_totals = sorted(
            self._shards().groupBy("part").agg(F.sum("n_tokens")).collect()
        )
        starts = lengths_to_offsets([n_tokens for _, n_tokens in part_totals]).tolist()
        manifest = {
            "format": FORMAT_VERSION,
            "tokenizer_sha256": vocabulary.digest,
            "end_id": end_id,
            "n_tokens": starts[-1],
        }
        manifest |= {
            "parts": [part for part, _ in part_totals],
            "part_starts": starts[:-1],
        }
        write_json(self.spark, f"{self.folder}/manifest.json", manifest)

    def manifest(self) -> dict:
        manifest = read_json(self.spark, f"{self.folder}/manifest.json")
        if not manifest or manifest.get("format") != FORMAT_VERSION:
            raise FileNotFoundError(f"{self.folder} holds no complete token store")
        return manifest

    def read(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_shards(batches: Batches) -> Batches:
            for shard in _iter_rows(batches):
                ids = _load_grammar(shard).decode(0, shard["n_tokens"])
                offsets = lengths_to_offsets(shard["doc_tokens"])
                packed_ids = to_binary_array(ids, offsets * ids.itemsize).cast(
                    pa.binary()
                )
                columns = [
                    shard["doc_ids"],
                    shard["start"] + offsets[:-1],
                    shard["doc_tokens"],
                    packed_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

        shards = self._shards_between(0, self.manifest()["n_tokens"])
        return map_batches(
            shards, decode_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard."""

        def decode_shards(batches: Batches) -> Batches:
            for shard in _iter_rows(batches):
                ids = _load_grammar(shard).decode(
                    start - shard["start"], stop - shard["start"]
                )
                yield pa.record_batch(
                    {"start": [max(start, shard["start"])], "ids": [ids.tobytes()]}
                )

        return map_batches(
            self._shards_between(start, stop), decode_shards, "start long, ids binary"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _shards_between(self, start: int, stop: int) -> DataFrame:
        """Return the shards that overlap ``[start, stop)``. The ``part`` filter is pushed down to skip other files."""
        manifest = self.manifest()
        parts = np.array(manifest["parts"], np.int32)
        starts = np.array(manifest["part_starts"], np.int64)
        overlaps = (starts < stop) & (
            starts + np.diff(starts, append=manifest["n_tokens"]) > start
        )
        parts, starts = parts[overlaps], starts[overlaps]
        part_starts = self.spark.createDataFrame(
            pa.table({"part": parts, "part_start": starts})
        )
        shards = self._shards().filter(
            col("part").between(*parts[[0, -1]].tolist()) if parts.size else lit(False)
        )
        return (
            lookup_join(shards, part_starts, ["part"], lookup_rows=len(parts))
            .withColumn("start", col("part_start") + col("part_offset"))
            .filter((col("start") < stop) & (col("start") + col("n_tokens") > start))
        )


def _encode_documents(
    batches: Batches, vocabulary: VocabularyFile, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    encode = vocabulary.load(library_encoder)
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        ids, offsets = append_end_id(*encode(batch["text"]), end_id)
        yield from zip(
            batch["doc_id"].to_numpy(), np.split(ids, offsets[1:-1]), strict=True
        )


def _group_into_shards(
    documents: Iterator[tuple[int, np.ndarray]], shard_tokens: int
) -> Iterator[dict[int, np.ndarray]]:
    shard, n_tokens = {}, 0
    for doc_id, ids in documents:
        shard[doc_id] = ids
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = {}, 0
    if shard:
        yield shard


def _build_shard_row(
    part: int, part_offset: int, documents: dict[int, np.ndarray]
) -> pa.RecordBatch:
    ids = np.concatenate(list(documents.values()))
    grammar = compress(ids)
    symbol_bytes = 2 if grammar.terminals + len(grammar.rules) < 1 << 16 else 4
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "part_offset": [part_offset],
            "n_tokens": [len(ids)],
            "doc_ids": [np.array(list(documents))],
            "doc_tokens": [list(map(len, documents.values()))],
            "terminals": pa.array([grammar.terminals], pa.int32()),
            "symbol_bytes": pa.array([symbol_bytes], pa.int32()),
            "sequence": [grammar.sequence.astype(f"<u{symbol_bytes}").tobytes()],
            "rules": [grammar.rules.astype(f"<u{symbol_bytes}").tobytes()],
            "rule_lengths": [grammar.lengths.astype("<u4").tobytes()],
        }
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _load_grammar(shard: dict) -> Grammar:
    sequence, rules = (
        np.frombuffer(shard[name], f"<u{shard['symbol_bytes']}")
        for name in ("sequence", "rules")
    )
    return Grammar(
        shard["terminals"],
        sequence,
        rules.reshape(-1, 2),
        np.frombuffer(shard["rule_lengths"], "<u4"),
    )
