"""Join helpers that handle data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, count, expr, lit

BROADCAST_ROWS_SETTING = "spark.scrimmage.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` with few rows per key.

    Spark broadcasts a small lookup; otherwise adaptive query execution (AQE) splits skewed partitions.
    AQE only does so if the join neither reuses the partitioning of an upstream aggregate nor supplies
    partitioning to a downstream operator. Masking the join keys from the optimizer prevents both.

    If the row count of a narrow lookup is known, pass it as ``lookup_rows`` so that a small lookup
    is broadcast without shuffling ``rows``.
    """
    broadcast_threshold = int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if lookup_rows is not None and lookup_rows <= broadcast_threshold:
        lookup = broadcast(lookup)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{_mask_from_optimizer(key)} = {_mask_from_optimizer(alias)}"
        for key, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, salt: Column
) -> DataFrame:
    """Run a ``lookup_join`` that distributes each key across the values of ``salt``, without relying on AQE.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well. Salting costs
    an extra pass over ``rows`` to find the salt values for which each lookup row must be replicated.
    """
    salted = rows.withColumn("_salt", salt)
    replicated_lookup = lookup_join(
        salted.select(*keys, "_salt").distinct(), lookup, keys
    )
    return lookup_join(salted, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _mask_from_optimizer(column: str) -> str:
    """Wrap ``column`` in a no-op expression that the optimizer does not treat as the original column."""
    return f"greatest({column}, {column})"


def join_player_season(
    games: DataFrame, players: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with one row per player and week to one with a row per player and season.

    ``player_id`` is the only equi-join key, so downstream career windows and season totals reuse
    the shuffle by player. The number of weeks bounds the rows per player.
    Both tables grow with the data, so the hint requests a sort-merge join, which holds neither in memory.
    """
    renamed_players = players.withColumnsRenamed(
        {"player_id": "_player_id", "season": "_season"}
    ).hint("merge")
    condition = expr(
        "player_id = _player_id AND season >= _season AND season <= _season"
    )
    return games.join(renamed_players, condition, how).drop("_player_id", "_season")


def full_join_games(games: DataFrame, other_games: DataFrame) -> DataFrame:
    """Full outer join two player-week tables, shuffling by player only so that downstream steps reuse the shuffle."""
    key_aliases = {key: f"_{key}" for key in ("player_id", "season", "week")}
    condition = expr(
        "player_id = _player_id AND season >= _season AND season <= _season"
    )
    condition &= expr("week >= _week AND week <= _week")
    joined = games.join(other_games.withColumnsRenamed(key_aliases), condition, "full")
    return joined.withColumns(
        {key: coalesce(key, alias) for key, alias in key_aliases.items()}
    ).drop(*key_aliases.values())


def build_key_filter(
    changes: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters stored rows to the keys present in ``changes``. Triggers one small job.

    Each key's min/max range is pushed down to the Parquet scan to skip files outside it. If ``changes``
    is small enough to broadcast, the stored rows are not shuffled.
    """
    change_count, *key_bounds = changes.agg(
        count("*"), *[array(F.min(key), F.max(key)) for key in keys]
    ).first()
    range_predicate, changed_keys = lit(True), changes.select(*keys).distinct()
    for key, (min_value, max_value) in zip(keys, key_bounds, strict=True):
        range_predicate &= col(key).between(min_value, max_value)
    return lambda df: lookup_join(
        df.filter(range_predicate), changed_keys, keys, "left_semi", change_count
    )


def filter_to_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the ``keys`` present in ``batch``, which must include ``season``. Triggers one small job.

    Only the batch's seasons are read, and the table is not shuffled unless the batch is too large to broadcast.
    """
    batch_keys = batch.select(*keys).distinct()
    counts_by_season = dict(batch_keys.groupBy("season").count().collect())
    pruned_table = table.filter(col("season").isin(list(counts_by_season)))
    return lookup_join(
        pruned_table, batch_keys, keys, "left_semi", sum(counts_by_season.values())
    )
