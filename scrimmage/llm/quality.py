"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from scrimmage.llm.documents import texts, text_or_empty
from scrimmage.llm.expressions import (
    WHITESPACE,
    WORD_PATTERN,
    count_where,
    let,
    regex_matches,
    named_struct,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8
SENTENCE_TERMINATORS = ".!?\"'”’»)。！？"
BULLETS = "•‣◦▪-*"

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

# What a rule can test: a count, or the ratio of two.
METRICS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "finished_line_share": ("n_finished_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of ``METRICS``. A ratio is judged only from ``from_count`` words or lines on."""

    metric: str
    minimum: float | None = None
    maximum: float | None = None
    from_count: int = 1

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"unknown metric {self.metric!r}; choose from {sorted(METRICS)}"
            )

    def broken(self, counts: Column) -> Column:
        """Whether the ``text_counts`` break the rule."""
        above, below = METRICS[self.metric]
        value = counts[above]
        if below:
            value = when(
                counts[below] >= self.from_count, try_divide(value, counts[below])
            )
        return coalesce(
            (value < lit(self.minimum)) | (value > lit(self.maximum)), lit(False)
        )


BASE_RULES = (
    QualityRule("words", minimum=20),
    QualityRule("repeated_word_share", maximum=0.3),
)
DEFAULT_RULES = (
    QualityRule("mean_word_length", minimum=2.5, maximum=12),
    QualityRule("symbols_per_word", maximum=0.1),
    QualityRule("capital_share", maximum=0.4),
    QualityRule("letterless_word_share", maximum=0.3),
    QualityRule("stop_word_share", minimum=0.02, from_count=50),
    QualityRule("duplicate_line_share", maximum=0.5),
    QualityRule("finished_line_share", minimum=0.12, from_count=10),
    QualityRule("bullet_line_share", maximum=0.9, from_count=5),
    QualityRule("ellipsis_line_share", maximum=0.3, from_count=5),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, the ``text_counts``, ``base_failed``, ``kept`` and the ``failed_rules``.

    ``BASE_RULES`` always apply, and ``rules`` come on top. The plan is a scan and a projection.

    A null or empty text has counts of zero and fails for its length. Long texts are counted whole.
    Each row is judged alone, repeated ones and those without an id too. Other columns are ignored,
    and an empty table gives no rows.
    """
    judged = texts(docs).select(
        "doc_id", verdict(col("text"), rules, stop_words).alias("verdict")
    )
    return judged.select(
        "doc_id",
        "verdict.counts.*",
        "verdict.base_failed",
        "verdict.kept",
        "verdict.failed_rules",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    return docs.filter(verdict(text_or_empty(), rules, stop_words)["kept"])


def verdict(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Compile a table of rules into one struct expression."""

    def decide(counts: Column) -> Column:
        def failures(table: Sequence[QualityRule]) -> Column:
            return array_compact(
                array(*[when(rule.broken(counts), rule.metric) for rule in table])
            )

        failed = failures([*BASE_RULES, *rules])
        return named_struct(
            counts=counts,
            base_failed=size(failures(BASE_RULES)) > 0,
            kept=size(failed) == 0,
            failed_rules=failed,
        )

    return let(text_counts(text, stop_words), decide)


def text_counts(text: Column, stop_words: Collection[str]) -> Column:
    """A struct of the counts behind ``METRICS``. Words end at ASCII white space, and a line needs a word."""
    # Looking up three spellings is far cheaper than lower-casing every word.
    spellings = sorted(
        {
            spell(word)
            for word in stop_words
            for spell in (str.lower, str.capitalize, str.upper)
        }
    )

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]

        def trimmed(line: Column) -> Column:
            return btrim(line, lit(WHITESPACE))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": count_where(
                words, lambda word: ~word.rlike(r"\p{L}")
            ),
            "n_stop_words": count_where(words, lambda word: word.isin(spellings)),
            "n_lines": size(lines),
            "n_finished_lines": count_where(
                lines,
                lambda line: trimmed(line).substr(-1, 1).isin(*SENTENCE_TERMINATORS),
            ),
            "n_bullet_lines": count_where(
                lines, lambda line: trimmed(line).substr(1, 1).isin(*BULLETS)
            ),
            "n_ellipsis_lines": count_where(
                transform(lines, trimmed),
                lambda line: line.endswith("...") | line.endswith("…"),
            ),
        }
        return named_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        named_struct(words=regex_matches(text, WORD_PATTERN), lines=lines), count
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """How many words lie in a window of words that the text has more than once.

    Hashes only narrow the search, which spares most texts any sort. The words of the remaining windows decide.
    """
    width = REPEAT_WINDOW_WORDS

    def spelled(start: Column) -> Column:
        return named_struct(
            key=concat_ws(" ", F.slice(words, start + 1, width)), start=start
        )

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, place: least(lit(width), start - get(starts, place - 1)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    def count(hashes: Column) -> Column:
        suspects = _duplicate_key_starts(
            transform(
                hashes, lambda hashed, start: named_struct(key=hashed, start=start)
            )
        )
        repeated = sort_array(_duplicate_key_starts(transform(suspects, spelled)))
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            let(repeated, covered)
        )

    return let(_ngram_hashes(words, width), count)


def _ngram_hashes(words: Column, width: int) -> Column:
    """A hash for each window of ``width`` words, from those of its two halves."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    shift = width // 2

    def pair_up(halves: Column) -> Column:
        windows = greatest(size(halves) - shift, lit(0))
        firsts = F.slice(halves, 1, windows)
        seconds = F.slice(halves, shift + 1, windows)
        return zip_with(firsts, seconds, lambda first, second: xxhash64(first, second))

    return let(_ngram_hashes(words, width - shift), pair_up)


def _duplicate_key_starts(entries: Column) -> Column:
    """The ``start`` of each entry whose ``key`` another entry has too."""

    def beside_equal(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return entry["key"].isin(
                get(ordered, place - 1)["key"], get(ordered, place + 1)["key"]
            )

        return F.filter(ordered, has_twin)["start"]

    return let(sort_array(entries), beside_equal)
