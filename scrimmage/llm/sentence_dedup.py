"""Passage-level deduplication based on repeated spans of sentences.

Each task hashes the spans in its texts, Spark joins matching spans across the corpus, and a final pass removes the
sentences of every occurrence except the first.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sized
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    sequence,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from scrimmage.llm.documents import select_unique_texts, with_valid_utf8
from scrimmage.llm.expressions import WHITESPACE
from scrimmage.llm.staging import Stage, scratch_tables, stage_to_disk
from scrimmage.llm.tasks import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    lengths_to_offsets,
)
from scrimmage.operators.joins import lookup_join

# A sentence ends at a newline or at terminal punctuation followed by whitespace, and includes its trailing whitespace.
_CLOSING_PUNCTUATION = r"""["'”’»)\]]{0,3}+"""
SENTENCE_PATTERN = re.compile(
    rf"(?=.)\s*+(?:[^.!?…。！？\n]++|[.!?…](?!{_CLOSING_PUNCTUATION}\s))*+(?:[.!?…]{_CLOSING_PUNCTUATION}|.)?\s*+",
    re.ASCII | re.DOTALL,
)

DEFAULT_SPAN_SENTENCES = 3
DEFAULT_LONG_SPAN_CHARS = 150
DEFAULT_OPEN_SPAN_WORDS = 26
BATCH_BYTES = 1 << 20

_SPAN_SCHEMA = "doc_id long, hash long, check long, first int, last int"
_RESULT_SCHEMA = "doc_id long, n_sentences long, removed array<int>, text string"

_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)

# Per span: two hashes, the index of a sentence it overlaps, and the first and last sentence to remove if a duplicate.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_sentences(
    docs: DataFrame,
    span_sentences: int = DEFAULT_SPAN_SENTENCES,
    long_span_chars: int | None = DEFAULT_LONG_SPAN_CHARS,
    open_span_words: int | None = DEFAULT_OPEN_SPAN_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_sentences``, ``removed`` sentence indices and deduplicated ``text``.

    Every sequence of ``span_sentences`` consecutive sentences is a span. Two more span types catch passages
    with fewer complete sentences, and can be disabled by passing None:

    - Long spans: the shortest sequence starting at each sentence that reaches ``long_span_chars`` characters
      or ``open_span_words`` words.
    - Open spans: the ``open_span_words`` words on either side of a sentence boundary, when they end inside a
      long sentence. Any passage of over 50 words that crosses a boundary therefore contains a span. The
      partially covered sentence is also removed if the overlap is at least a quarter of both it and the span.

    Spans are compared by 128-bit hash and match if their sentences are equal, ignoring surrounding whitespace.
    The first occurrence, ordered by ``doc_id`` and then position, is kept. The sentences of later occurrences are
    removed along with their trailing whitespace. Duplicate text in the middle of a single sentence is kept.

    Null or empty texts have no sentences, and long texts are not truncated. Rows with a null id are
    dropped, and rows with the same id are treated as one document. Other columns are ignored, and empty
    input returns no rows.
    """
    if span_sentences < 1:
        raise ValueError("a span needs at least one sentence")
    min_chars = long_span_chars or math.inf
    min_words = open_span_words or math.inf

    def hash_spans(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            sentences = _SentenceBatch(batch["text"].to_pylist())
            spans = list(sentences.whole_spans(span_sentences, min_chars, min_words))
            if open_span_words:
                spans += sentences.open_spans(span_sentences, open_span_words)
            hashes, sentence_idx, first, last = map(
                np.concatenate, zip(*spans, strict=True)
            )
            text_idx = sentences.text[sentence_idx]
            first, last = (
                np.stack([first, last]) - sentences.offsets[text_idx]
            ).astype(np.int32)
            columns = {
                "hash": hashes[:, 0],
                "check": hashes[:, 1],
                "first": first,
                "last": last,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"].take(text_idx), **columns})

    corpus = with_valid_utf8(select_unique_texts(docs))
    with scratch_tables(docs.sparkSession) as stage:
        removals = stage_to_disk(
            _find_duplicate_span_sentences(
                stage(map_batches(corpus, hash_spans, _SPAN_SCHEMA)), stage
            )
        )
    return map_batches(
        corpus.join(removals, "doc_id", "left"), _remove_sentences, _RESULT_SCHEMA
    )


def _find_duplicate_span_sentences(spans: DataFrame, stage: Stage) -> DataFrame:
    """Return the sorted indices of the sentences to remove from each document.

    This tolerates skew: even a span shared by a third of all documents is partially aggregated to one row per task,
    and the join can be split. Duplicate spans grow with the corpus, so use a sort-merge join, never a broadcast.
    """
    join_keys = ["hash", "check"]
    position = struct("doc_id", "first", "last")
    duplicates = (
        spans.groupBy(*join_keys)
        .agg(F.min(position).alias("original"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    occurrences = lookup_join(
        spans.filter("first <= last"),
        stage(duplicates.drop("uses")).hint("merge"),
        join_keys,
    )
    indices = array_distinct(flatten(collect_list(sequence("first", "last"))))
    return (
        occurrences.filter(position != col("original"))
        .groupBy("doc_id")
        .agg(sort_array(indices).alias("removed"))
    )


class _SentenceBatch:
    """The trimmed sentences of a batch of texts, indexed across the whole batch. Each sentence is hashed once."""

    def __init__(self, texts: list[str]):
        sentences_by_text = list(map(SENTENCE_PATTERN.findall, texts))
        self.offsets = lengths_to_offsets(_lengths(sentences_by_text))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        trimmed = list(
            map(str.strip, chain.from_iterable(sentences_by_text), repeat(WHITESPACE))
        )
        encoded = list(map(str.encode, trimmed))
        self.chars = _lengths(trimmed)
        self.hashes = _hash_strings(encoded)
        self.content = b"\n".join(encoded)

        data = np.frombuffer(self.content, np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        self.word_starts, self.word_ends = (
            np.flatnonzero(np.diff(is_space, prepend=True, append=True))
            .reshape(-1, 2)
            .T
        )
        self.first_word = np.searchsorted(
            self.word_starts, lengths_to_offsets(_lengths(encoded) + 1)
        )
        self.words = np.diff(self.first_word)

    def whole_spans(
        self, span_sentences: int, min_chars: float, min_words: float
    ) -> Iterator[Spans]:
        """Yield spans of complete sentences by extending each sequence one sentence at a time.

        A sequence is emitted when it first reaches ``min_chars`` or ``min_words``, and at ``span_sentences`` sentences.
        """
        char_offsets = lengths_to_offsets(self.chars)
        word_offsets = self.first_word

        def is_long(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            return (char_offsets[stop] - char_offsets[start] >= min_chars) | (
                word_offsets[stop] - word_offsets[start] >= min_words
            )

        first = np.arange(len(self.text))
        hashes = self.hashes
        for count in range(1, span_sentences):
            mask = is_long(first, first + count) & ~is_long(first, first + count - 1)
            yield hashes[mask], first[mask], first[mask], first[mask] + count - 1
            can_extend = self._same_text(first, first + count)
            first = first[can_extend]
            hashes = _extend_span_hashes(hashes[can_extend], self.hashes[first + count])
        yield hashes, first, first, first + span_sentences - 1

    def open_spans(self, span_sentences: int, span_words: int) -> Iterator[Spans]:
        """Yield spans of complete sentences, padded to ``span_words`` with an adjacent sentence's nearest words."""
        for side in (-1, 1):
            partial_idx = np.arange(len(self.text))
            pad_words = np.full(len(self.text), span_words)
            for n_complete in range(span_sentences):
                # A passage twice the span length is matched at its longer partial end, which must fit in this sentence.
                mask = (pad_words > 0) & (
                    2 * self.words[partial_idx] >= span_words + pad_words - 1
                )
                yield self._filled_up(
                    partial_idx[mask], pad_words[mask], side, n_complete, span_words
                )
                neighbour = partial_idx + side * (n_complete + 1)
                can_extend = self._same_text(partial_idx, neighbour)
                partial_idx = partial_idx[can_extend]
                pad_words = pad_words[can_extend] - self.words[neighbour[can_extend]]

    def _filled_up(
        self,
        partial_idx: np.ndarray,
        pad_words: np.ndarray,
        side: int,
        n_complete: int,
        span_words: int,
    ) -> Spans:
        word_idx = (
            self.first_word[partial_idx]
            if side < 0
            else self.first_word[partial_idx + 1] - pad_words
        )
        bounds = zip(
            self.word_starts[word_idx].tolist(),
            self.word_ends[word_idx + pad_words - 1].tolist(),
            strict=True,
        )
        hashes = _hash_strings(
            [self.content[start:end] for start, end in bounds], seed=2 + side
        )
        for step in range(1, n_complete + 1):
            hashes = _extend_span_hashes(hashes, self.hashes[partial_idx + side * step])
        remove_partial = 4 * pad_words >= np.maximum(
            span_words, self.words[partial_idx]
        )
        near = np.where(remove_partial, partial_idx, partial_idx + side)
        far = partial_idx + side * n_complete
        return (
            (hashes, partial_idx, far, near)
            if side < 0
            else (hashes, partial_idx, near, far)
        )

    def _same_text(self, sentence_idx: np.ndarray, other_idx: np.ndarray) -> np.ndarray:
        text_idx = self.text[sentence_idx]
        return (self.offsets[text_idx] <= other_idx) & (
            other_idx < self.offsets[text_idx + 1]
        )


def _lengths(values: Iterable[Sized]) -> np.ndarray:
    return np.fromiter(map(len, values), np.int64)


def _hash_strings(strings: Iterable[bytes], seed: int = 0) -> np.ndarray:
    digests = map(xxh3_128_digest, strings, repeat(seed))
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def _extend_span_hashes(
    span_hashes: np.ndarray, sentence_hashes: np.ndarray
) -> np.ndarray:
    """Combine each span hash with the hash of one additional sentence."""
    unsigned = span_hashes.view(np.uint64)
    return ((unsigned ^ unsigned >> 29) * _HASH_MULTIPLIER).view(
        np.int64
    ) + sentence_hashes


def _remove_sentences(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        removed = batch["removed"].fill_null([])
        counts = []
        texts = []
        for text, indices in zip(
            batch["text"].to_pylist(), removed.to_pylist(), strict=True
        ):
            sentences = SENTENCE_PATTERN.findall(text)
            for idx in indices:
                sentences[idx] = ""
            counts.append(len(sentences))
            texts.append("".join(sentences))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_sentences": counts,
                "removed": removed,
                "text": texts,
            }
        )
