"""Distinguish random strings from ordinary identifiers using two first-order, character-level Markov models."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    col,
    concat_ws,
    explode,
    expr,
    initcap,
    inline,
    instr,
    lit,
    lower,
    pmod,
    repeat,
    replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    xxhash64,
)

from scrimmage.llm.documents import texts
from scrimmage.llm.expressions import indexes, let, regex_matches, named_struct

# Characters used in keys and identifiers. All other characters map to state 0.
CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")
ALPHABET = "".join(CHAR_CLASSES)
NUM_STATES = len(ALPHABET) + 1

DEFAULT_TRAINING_DOCUMENTS = 1_000
DEFAULT_TRAINING_PHRASES = 10_000

# Common source code words, so that the training data has realistic identifiers even if the corpus has no code.
PROGRAMMING_WORDS = """
    abstract access account adapter address application array attribute authentication background batch buffer build
    cache callback change check child class client column command component configuration connection content context
    controller count create current data database default delete description directory document element enable
    environment error event exception execute factory field file filter format function generate get group handler
    header helper identifier image implementation index information initialize input instance interface item job key
    length library list listener load local logger manager maximum message method model module name network number
    object option output parameter parent path process property provider public query queue read record request
    resource response result return server service session set size source start state status storage stream string
    system table target test thread timeout transaction type update user validation value version view window write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each state transition, in bits, for random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio in bits per transition, or null for fewer than two characters."""
        ratio_table = expr(
            f"array({', '.join(f'{ratio:.4f}D' for ratio in self.log_ratios)})"
        )

        def mean_ratio(transitions: Column) -> Column:
            return try_divide(
                aggregate(transitions, lit(0.0), lambda acc, x: acc + ratio_table[x]),
                size(transitions),
            )

        return let(_char_transitions(token), mean_ratio)


def fit_randomness_model(samples: DataFrame, backoff: float = 0.1) -> RandomnessModel:
    """Fit both models on a string ``sample`` and a boolean ``is_random``. Rows with a null in either are ignored.

    Spark counts the transitions, producing at most ``NUM_STATES`` squared rows per label. Each probability
    is interpolated, with weight ``backoff``, with an estimate based only on the two character classes, so
    that a bigram missing from the training samples is not treated as proof of randomness.
    """
    transitions = samples.dropna(subset=["is_random"]).select(
        "is_random", explode(_char_transitions(col("sample")))
    )
    counts = np.full((2, NUM_STATES, NUM_STATES), 0.1)
    for is_random, transition, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[int(is_random)].flat[transition] += count
    state_classes = np.repeat(
        np.arange(len(CHAR_CLASSES) + 1), [1, *map(len, CHAR_CLASSES)]
    )
    class_weights = _normalize_counts(state_classes[:, None] == state_classes)
    logp_ordinary, logp_random = np.log2(
        (1 - backoff) * _normalize_counts(counts)
        + backoff * _normalize_counts(class_weights @ counts @ class_weights)
    )
    return RandomnessModel(tuple((logp_random - logp_ordinary).ravel().tolist()))


def generate_labelled_samples(
    docs: DataFrame,
    num_documents: int = DEFAULT_TRAINING_DOCUMENTS,
    max_phrases: int = DEFAULT_TRAINING_PHRASES,
) -> DataFrame:
    """Generate synthetic training samples from an unlabelled corpus.

    Up to ``max_phrases`` three-word phrases are sampled by hash from about ``num_documents`` texts.
    Negative samples are the phrases formatted in common identifier styles. Positive (random) samples
    are their digests in common key encodings.
    """
    corpus = texts(docs)
    sampled_docs = corpus.filter(
        pmod(xxhash64("doc_id"), corpus.count() // num_documents + 1) == 0
    )
    # Letters adjacent to a digit are more likely part of a key than a word.
    phrases = _extract_phrases(
        sampled_docs,
        regex_matches(col("text"), r"(?<![\w+/=-])[A-Za-z][a-z]{0,39}+(?![\w+/=-])"),
    )
    phrases = (
        phrases.distinct().orderBy(xxhash64("phrase"), "phrase").limit(max_phrases)
    )

    vocabulary = split(lit(" ".join(PROGRAMMING_WORDS)), " ")
    shuffled = sort_array(
        transform(
            vocabulary, lambda word: named_struct(key=xxhash64(word, "id"), word=word)
        )
    )
    phrases = phrases.union(
        _extract_phrases(
            docs.sparkSession.range(0, 10, numPartitions=1), shuffled["word"]
        )
    )

    phrase = col("phrase")
    samples = [
        named_struct(sample=sample, is_random=lit(False))
        for sample in _synthetic_identifiers(phrase)
    ]
    samples += [
        named_struct(sample=sample, is_random=lit(True))
        for sample in _synthetic_keys(phrase)
    ]
    return phrases.repartition("phrase").select(inline(array(*samples)))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _char_transitions(token: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            indexes(size(states) - 1), lambda i: states[i] * NUM_STATES + states[i + 1]
        )

    return let(
        transform(split(token, ""), lambda character: instr(lit(ALPHABET), character)),
        encode_transitions,
    )


def _extract_phrases(df: DataFrame, words: Column) -> DataFrame:
    def build_trigrams(tokens: Column) -> Column:
        return transform(
            indexes(size(tokens) - 2),
            lambda start: concat_ws(" ", F.slice(tokens, start + 1, 3)),
        )

    return df.select(explode(let(words, build_trigrams)).alias("phrase"))


def _synthetic_identifiers(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    numeric_suffix = pmod(xxhash64(phrase), 10_000).cast("string")
    separator_run = repeat(substring(lit("-=_/+"), pmod(F.hash(phrase), 5) + 1, 1), 4)
    return [
        join_words(phrase, ""),
        join_words(initcap(phrase), ""),
        join_words(upper(phrase), "_"),
        concat_ws("_", join_words(phrase, "_"), numeric_suffix),
        concat_ws(
            "-", join_words(phrase, "-"), numeric_suffix, reverse(numeric_suffix)
        ),
        join_words(phrase, "/"),
        separator_run,
    ]


def _synthetic_keys(phrase: Column) -> list[Column]:
    hex_digest = sha2(phrase, 256)
    base64_digest = base64(unhex(hex_digest))
    alphanumeric = translate(base64_digest, "+/=", "")
    return [
        hex_digest.substr(1, 32),
        upper(hex_digest.substr(33, 16)),
        base64_digest,
        translate(reverse(base64_digest), "+/=", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]
