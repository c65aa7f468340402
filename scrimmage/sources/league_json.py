"""Parse and validate JSON exports of league settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    reverse,
    size,
    when,
)

from scrimmage.rules import LEAGUE_SIZE_FIELDS

SETTINGS_TYPES = {
    **dict.fromkeys(LEAGUE_SIZE_FIELDS, "bigint"),
    "roster_slots": "map<string, bigint>",
    "scoring": "map<string, double>",
}
_RULE_MAP_FIELDS = ("roster_slots", "scoring")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def validate_exports(exports_df: DataFrame) -> DataFrame:
    """Parse ``settings_json`` into one column per setting, and set ``reason`` on invalid exports."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SETTINGS_TYPES.items()
    )
    settings = from_json(
        "settings_json", f"{schema}, _corrupt string", _STRICT_JSON_OPTIONS
    )
    # inline_outer blocks predicate pushdown, so each JSON string is parsed once rather than once per field.
    parsed_df = exports_df.select("*", inline_outer(array(settings)))

    # The parser ignores anything after the first object. Wrap the string in an array to detect trailing content.
    is_single_object = col("settings_json").rlike(r"(?s)\A\s*+\{.*\}\s*+\z") & (
        json_array_length(concat(lit("["), "settings_json", lit("]"))).eqNullSafe(1)
    )
    rejection_reasons = [
        when(isnull("settings_json"), "no_text"),
        when(~is_single_object, "not_a_json_object"),
        when(isnotnull("_corrupt"), "invalid_member"),
        *[when(isnull(name), f"missing_{name}") for name in SETTINGS_TYPES],
        *[
            when(exists(map_values(name), isnull), f"null_in_{name}")
            for name in _RULE_MAP_FIELDS
        ],
    ]
    deduplicated_maps = {
        name: _deduplicate_map_keys(col(name)) for name in _RULE_MAP_FIELDS
    }
    return parsed_df.withColumns(
        {**deduplicated_maps, "reason": coalesce(*rejection_reasons)}
    ).drop("_corrupt")


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last value for each key. JSON allows duplicate keys, and Spark's parser retains them all."""
    reversed_entries = reverse(map_entries(map_col))
    last_entries = F.filter(
        reversed_entries,
        lambda entry, index: array_position(reversed_entries["key"], entry["key"])
        == index + 1,
    )
    has_duplicates = size(array_distinct(map_keys(map_col))) < size(map_col)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(map_col)
