"""Column expressions for parsing fields and numbers from lines of manually edited CSV files.

Spark's CSV reader applies one column order to a whole directory and silently repairs malformed quotes.
Uploaded files have varying columns, and malformed lines must be reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType

# Common placeholders for missing values in manually entered data.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Possessive quantifiers keep matching linear-time on long or malformed lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def is_well_quoted(line: Column) -> Column:
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(r'(?s)\A".*"\z'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def null_if_blank(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Pass strings through; otherwise parse a plain decimal, or return null. Longs are truncated toward zero."""
    if data_type == StringType():
        return field
    number = when(field.rlike(_DECIMAL_PATTERN), field)
    if data_type == LongType():
        number = regexp_replace(number, r"\A([+-]?)([0-9]*).*", "$10$2")
    return number.try_cast(data_type)
