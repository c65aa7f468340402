"""Secret detection and redaction with regex patterns and a randomness model, using only built-in Spark functions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from scrimmage.llm.documents import texts, text_or_empty
from scrimmage.llm.expressions import exclusive_scan, let, regex_matches, named_struct
from scrimmage.llm.randomness import (
    RandomnessModel,
    fit_randomness_model,
    generate_labelled_samples,
)

# Tie-break order for spans with the same start offset. All kinds except the last are detected by regex alone.
SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
# Match "=" only as trailing padding, so the name in "name=value" is not treated as part of the value.
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"

DEFAULT_MIN_BITS = 0.75
PLACEHOLDER = "[REDACTED]"

_SPAN_ARRAY_TYPE = "array<struct<start: int, rank: int, end: int>>"


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    min_bits: float = DEFAULT_MIN_BITS,
    with_names: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` detected by ``find_secret_spans`` for each row.

    If ``model`` is omitted, one is fitted on ``generate_labelled_samples(docs)``. The scan itself needs no shuffle.

    Null or empty texts have no spans, and long texts are not truncated. Rows are scanned independently,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    model = model or fit_randomness_model(generate_labelled_samples(docs))
    return texts(docs).select(
        "doc_id",
        find_secret_spans(col("text"), model, min_bits, with_names).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    min_bits: float = DEFAULT_MIN_BITS,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the secrets that ``scan_secrets`` detects in ``text``, preserving all rows and columns of ``docs``.

    Overlapping spans are replaced by a single placeholder. Null texts and texts without secrets are unchanged.
    If ``length_column`` is given, it is updated to the new character count for each redacted text.
    """
    model = model or fit_randomness_model(generate_labelled_samples(docs))

    def redact_spans(spans: Column) -> Column:
        def build_redacted_text(characters: Column) -> Column:
            def build_segment(span: Column, prev_max_end: Column) -> Column:
                prefix = concat_ws(
                    "",
                    F.slice(characters, prev_max_end + 1, span["start"] - prev_max_end),
                )
                return when(
                    span["start"] >= prev_max_end, concat(prefix, lit(placeholder))
                )

            segments = zip_with(
                spans, exclusive_scan(spans["end"], greatest), build_segment
            )
            return concat_ws(
                "",
                segments,
                F.slice(characters, array_max(spans["end"]) + 1, size(characters)),
            )

        return when(size(spans) > 0, let(split("text", ""), build_redacted_text))

    new_text = let(find_secret_spans(text_or_empty(), model, min_bits), redact_spans)
    redacted_df = docs.select(
        struct("*").alias("row"), explode(array(new_text)).alias("new_text")
    )
    row = col("row").withField("text", coalesce("new_text", "row.text"))
    if length_column:
        length = F.length("new_text").cast(docs.schema[length_column].dataType)
        row = row.withField(
            f"`{length_column}`", coalesce(length, col("row")[length_column])
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_bits: float = DEFAULT_MIN_BITS,
    with_names: bool = False,
) -> Column:
    """Return the secrets in ``text`` as an array of (``kind``, ``start``, ``end``) structs, sorted by ``start``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. The kinds are:

    - ``assign``: a value of at least 12 characters assigned to a name such as password or token.
      ``with_names`` extends the span to the whole assignment, starting at the name.
    - ``access``: a cloud access key id.
    - ``hex``: 16 or more lowercase hexadecimal digits.
    - ``random``: 16 or more key characters that ``model`` scores at ``min_bits`` or higher, unless they are
      contained in another span.
    """

    def meets_min_length(value: Column) -> Column:
        return F.length(value) >= MIN_ASSIGNED_LENGTH

    candidate_spans = concat(
        _find_match_spans(
            text,
            "assign",
            ASSIGNMENT_PATTERN,
            meets_min_length,
            group=2,
            whole_match=with_names,
        ),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_PATTERN),
        _find_match_spans(
            text,
            "random",
            CANDIDATE_PATTERN,
            lambda token: model.score(token) >= min_bits,
        ),
    )

    def to_output_span(span: Column, prev_max_end: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]]
        should_keep = (kind != "random") | (span["end"] > prev_max_end)
        return when(
            should_keep, named_struct(kind=kind, start=span["start"], end=span["end"])
        )

    def build_output_spans(spans: Column) -> Column:
        return array_compact(
            zip_with(spans, exclusive_scan(spans["end"], greatest), to_output_span)
        )

    return let(sort_array(candidate_spans), build_output_spans)


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
    group: int = 0,
    whole_match: bool = False,
) -> Column:
    """Return the spans of the values of capture ``group`` that satisfy ``predicate``.

    The group must be at the end of the pattern. With ``whole_match``, each span covers the entire match.
    Spark does not expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def compute_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        deltas = zip_with(
            gaps,
            regex_matches(text, pattern),
            lambda gap, match: F.length(gap) + F.length(match),
        )
        ends = let(
            deltas,
            lambda xs: zip_with(
                xs, exclusive_scan(xs, operator.add), lambda a, b: a + b
            ),
        )

        def build_span(value: Column, end: Column) -> Column:
            span = named_struct(
                start=end - value["length"], rank=lit(SECRET_KINDS.index(kind)), end=end
            )
            return when(value["accepted"], span)

        def with_match_length(value: Column, match: Column) -> Column:
            return value.withField("length", F.length(match))

        extents = (
            zip_with(values, regex_matches(text, pattern), with_match_length)
            if whole_match
            else values
        )
        spans = array_compact(zip_with(extents, ends, build_span))
        return when(array_contains(values["accepted"], True), spans).otherwise(
            array().cast(_SPAN_ARRAY_TYPE)
        )

    def evaluate_match(value: Column) -> Column:
        return named_struct(length=F.length(value), accepted=predicate(value))

    return let(
        transform(regex_matches(text, pattern, group), evaluate_match), compute_spans
    )
