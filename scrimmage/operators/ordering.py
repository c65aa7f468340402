"""Skew-resistant ranks, running totals and exact quantiles within groups of any size.

A window function processes a whole group in one task. To avoid that, large groups are first range-partitioned
into slices of roughly equal size. The window runs within each slice, and the aggregates of the group's
preceding slices are joined in as offsets from a table with at most one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_first,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from scrimmage.operators.joins import lookup_join
from scrimmage.workspace import materialize

GROUP_ROWS_SETTING = "spark.scrimmage.maxGroupRows"
DEFAULT_GROUP_ROWS = 50_000
SLICE_COLUMN = "_slice"

_Aggregates = Mapping[str, tuple[Callable[[Column | str], Column], Column]]


def has_large_group(df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether any group exceeds the configured row limit. Triggers one count job."""
    return (
        not df.groupBy(*group_cols)
        .count()
        .filter(col("count") > _get_max_group_rows(df))
        .isEmpty()
    )


@dataclass(frozen=True)
class GroupSizes:
    """A table's row count, group count and largest group size, and whether that group exceeds the row limit."""

    rows: int
    groups: int
    largest: int
    oversized: bool


def compute_group_sizes(df: DataFrame, group_cols: Sequence[str]) -> GroupSizes:
    """Compute group size statistics. Triggers one count job."""
    num_rows, num_groups, max_size = (
        df.groupBy(*group_cols)
        .count()
        .agg(F.sum("count"), count("*"), F.max("count"))
        .first()
    )
    return GroupSizes(
        num_rows or 0,
        num_groups,
        max_size or 0,
        (max_size or 0) > _get_max_group_rows(df),
    )


def _get_max_group_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window definition partitioned by ``groups`` and sorted by ``order``, ascending with nulls last.

    Methods that add columns use a plain window unless the input has been sliced with ``split``.
    """

    groups: Sequence[str]
    order: Sequence[Column | str]
    backward: bool = False

    def reversed(self) -> "Ordering":
        """Return an ordering with the opposite sort direction. It can reuse the same slices."""
        return replace(self, backward=not self.backward)

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into slices. The boundaries are sampled, so checkpoint to keep them stable."""
        partitioned = df.repartitionByRange(
            *self.groups, *map(asc_nulls_last, self.order)
        )
        return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

    def split_if_large(self, df: DataFrame) -> DataFrame:
        """Split only if a group exceeds the row limit. Intended for groups that are usually small, such as drafts."""
        df = materialize(df.drop(SLICE_COLUMN))
        return self.split(df) if has_large_group(df, self.groups) else df

    def partition_keys(self, df: DataFrame) -> Sequence[str]:
        """Return the window partition columns for ``df``."""
        return (
            [*self.groups, SLICE_COLUMN] if SLICE_COLUMN in df.columns else self.groups
        )

    def running(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add cumulative sums and maxima within each group, including the current row."""
        sums, maxima = sums or {}, maxima or {}
        aggregates = {name: (F.sum, value) for name, value in sums.items()}
        aggregates |= {name: (F.max, value) for name, value in maxima.items()}
        window = self._window(df, self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windowed = self._spread(df).withColumns(
            {
                name: agg_fn(value).over(window)
                for name, (agg_fn, value) in aggregates.items()
            }
        )
        if SLICE_COLUMN not in df.columns:
            return windowed
        offsets = {name: col(f"_carried.{name}") for name in aggregates}
        totals = {
            name: coalesce(col(name) + offsets[name], col(name), offsets[name])
            for name in sums
        }
        totals |= {name: greatest(col(name), offsets[name]) for name in maxima}
        return (
            self._carry(windowed, df, self.groups, aggregates, "_carried")
            .withColumns(totals)
            .drop("_carried")
        )

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running(df, sums={output_col: lit(1)})

    def rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a rank within each group: 1 plus the number of rows strictly ahead by the first sort column.

        The remaining sort columns only distribute large ties across slices.
        """
        ranked = self._spread(df).withColumn(
            output_col, F.rank().over(self._window(df, self.order[:1])).cast("long")
        )
        if SLICE_COLUMN not in df.columns:
            return ranked
        count_agg = {"n": (F.sum, lit(1))}
        ranked = self._carry(ranked, df, self.groups, count_agg, "_ahead")
        ranked = self._carry(
            ranked, df, [*self.groups, self.order[0]], count_agg, "_tied"
        )
        offset = expr("coalesce(_ahead.n, 0) - coalesce(_tied.n, 0)")
        return ranked.withColumn(output_col, col(output_col) + offset).drop(
            "_ahead", "_tied"
        )

    def _direction(self, column: Column | str) -> Column:
        return desc_nulls_first(column) if self.backward else asc_nulls_last(column)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition sliced input, since existing partitioning by group would keep all of a group's slices in one task."""
        return (
            df.repartition(*self.partition_keys(df))
            if SLICE_COLUMN in df.columns
            else df
        )

    def _window(self, df: DataFrame, order_cols: Sequence[Column | str]) -> WindowSpec:
        return Window.partitionBy(*self.partition_keys(df)).orderBy(
            *map(self._direction, order_cols)
        )

    def _carry(
        self,
        target: DataFrame,
        source: DataFrame,
        group_cols: Sequence[Column | str],
        aggregates: _Aggregates,
        output_col: str,
    ) -> DataFrame:
        """Add to ``target`` a struct of ``aggregates`` over the preceding slices of each row's group in ``source``."""
        group_key = struct(*group_cols)
        slice_totals = source.groupBy(group_key.alias("_group"), SLICE_COLUMN).agg(
            *[
                agg_fn(value).alias(column)
                for column, (agg_fn, value) in aggregates.items()
            ]
        )
        prior_slices = (
            Window.partitionBy("_group")
            .orderBy(self._direction(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = [
            agg_fn(column).over(prior_slices).alias(column)
            for column, (agg_fn, _) in aggregates.items()
        ]
        offsets = slice_totals.select(
            "_group",
            SLICE_COLUMN,
            when(count("*").over(prior_slices) > 0, struct(*totals)).alias(output_col),
        ).filter(isnotnull(output_col))
        # Only a slice's first group can start in an earlier slice, so this broadcasts at most one row per shuffle partition.
        return (
            target.withColumn("_group", group_key)
            .join(broadcast(offsets), [SLICE_COLUMN, "_group"], "left")
            .drop("_group")
        )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a row number within groups of unbounded size, such as all players in a season."""
    ordering = Ordering(group_cols, order_cols)
    return ordering.row_number(ordering.split(df), output_col).select(
        *df.columns, output_col
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a rank within groups of unbounded size. Ties in the first sort column share a rank."""
    ordering = Ordering(group_cols, order_cols)
    return ordering.rank(ordering.split(df), output_col).select(*df.columns, output_col)


def describe_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact, linearly interpolated quantiles per group.

    Spark's exact percentile holds all of a group's values in one buffer. This instead counts each distinct
    value and derives the quantiles from the cumulative counts. Group columns must not be null.
    """
    value = col(column)
    weight = col("weight")
    n = col("n")
    ordering = Ordering(group_cols, [column])
    value_counts = df.groupBy(*group_cols, column).agg(
        count("*").alias("rows"), count(column).alias("weight")
    )
    sliced_counts = ordering.split(value_counts)
    totals = sliced_counts.groupBy(*group_cols).agg(
        F.sum(weight).alias("n"),
        F.sum(col("rows") - weight).alias("null_count"),
        try_divide(F.sum(value * weight), F.sum(weight)).alias("mean_value"),
    )

    def interpolate_quantile(probability: float) -> Column:
        index = (n - 1) * probability
        lower, upper = (
            F.min(when(col("through") > round_fn(index), value))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (index - floor(index))

    sum_of_squares = F.sum(weight * (value - col("mean_value")) ** 2)
    return (
        lookup_join(
            ordering.running(sliced_counts, sums={"through": weight}),
            totals,
            group_cols,
        )
        .groupBy(*group_cols, "n", "null_count")
        .agg(
            first("mean_value").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, n - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *[
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ],
            F.max(value).alias("max_value"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Compute the non-null count and approximate quantiles per group, using a mergeable sketch and a single shuffle."""
    sketch = percentile_approx(
        col(column).cast("double"), list(quantiles.values()), accuracy
    )
    estimates = (
        df.filter(isnotnull(column))
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), sketch.alias("values"))
    )
    return estimates.select(
        *group_cols,
        "n",
        *[col("values")[index].alias(name) for index, name in enumerate(quantiles)],
    )
