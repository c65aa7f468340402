"""Helpers for building array expressions that run in near-linear time in the length of the text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it in every lambda call."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def regex_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def indexes(count: Column) -> Column:
    """Return an array of the integers 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array using an associative ``combine``, starting from 0.

    Appending copies the array, so n values are scanned in blocks of about sqrt(n) to avoid quadratic cost.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return F.slice(aggregate(items, array(initial), append_prefix), 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 1
        return transform(
            indexes(block_size),
            lambda i: F.slice(items, i * block_size + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        return flatten(zip_with(blocks, scan(block_totals, lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)
