import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def sample_texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
