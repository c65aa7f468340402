import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if

from scrimmage.llm.documents import read_documents
from scrimmage.llm.quality import evaluate_quality
from scrimmage.llm.queries import quality_rules
from tests.support import records

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference(spark, small_dir, sample_texts):
    expected = sorted(
        (doc_id, *reference_base_metrics(text)) for doc_id, text in sample_texts.items()
    )
    assert records(quality_rules(spark, small_dir), *BASE_COLUMNS) == expected


def test_quality_rules_agree_with_labels(spark, medium_dir):
    evaluated_df = evaluate_quality(read_documents(spark, medium_dir)).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        records(
            evaluated_df.groupBy("quality").agg(
                count_if("kept") / count_if(~col("base_failed"))
            )
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
