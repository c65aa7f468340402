import base64
import os
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scrimmage.llm.bpe import decode_tokens, encode_and_decode, merge_pairs
from scrimmage.llm.pretokenize import piece_offsets
from scrimmage.llm.queries import byte_bpe_round_trip
from scrimmage.llm.tasks import flatten_binary
from scrimmage.llm.tokenization import PieceCache
from tests.support import records

# The pre-tokenization regex that the BPE rank files were built for.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = st.lists(
    st.text("''  \n\t\xa0\x1c\x00stremvldS1½!é語😀", max_size=40), max_size=5
)


def read_tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_to_id_lists(encode, texts: list[str]) -> list[list[int]]:
    ids, offsets = encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = map(bytes.split, read_tokenizer_file("byte_bpe_50k.tiktoken").splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=600)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_regex(texts):
    data, text_offsets = flatten_binary(pa.array(texts, pa.string()))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(piece_offsets(data, text_offsets))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_encoding_with_small_cache_matches_tiktoken(ranks, library, sample_texts):
    cache = PieceCache(partial(merge_pairs, ranks), slot_bits=7)
    long_pieces = [
        f"{'x' * length}{suffix}" for length in (22, 23, 24, 25) for suffix in "ab"
    ]
    unicode_sample = "".join(
        f"a{chr(codepoint)}1"
        for codepoint in range(0, 0x32400, 97)
        if not 0xD800 <= codepoint < 0xE000
    )
    for text in [
        *list(sample_texts.values())[:20],
        *long_pieces,
        *long_pieces,
        "\x00" * 24,
        "'s'll" * 99,
        unicode_sample,
    ]:
        assert encode_to_id_lists(cache.encode, [text]) == [
            library.encode_ordinary(text)
        ]


def test_handles_invalid_utf8_and_null_ids(spark):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert records(encode_and_decode(invalid_df), "decoded") == [("a�b".encode(),)]
    assert records(
        decode_tokens(spark.sql("SELECT cast(NULL AS array<int>) AS ids"))
    ) == [(None, b"")]
