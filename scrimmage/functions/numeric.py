"""Column expressions for null handling, rounding and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    lit,
    nanvl,
    rint,
    sqrt,
    try_divide,
)

POINT_DECIMALS = 6
POINT_TOLERANCE = 1e-6


def round_points(points: Column | str) -> Column:
    """Round off floating-point error so that equal scores tie regardless of summation order.

    Avoids ``F.round``, which converts every value to a decimal. Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**POINT_DECIMALS
    return (
        rint((col(points) if isinstance(points, str) else points) * scale) / scale + 0.0
    )


def round_for_report(value: Column | str) -> Column:
    """Round half to even at two decimals, removing floating-point error first so 2.1250000001 is treated as 2.125."""
    return bround(bround(value, POINT_DECIMALS), 2)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, because Spark aggregates skip nulls but propagate NaN."""
    return nanvl(value, lit(None).cast("double"))


def differs(old: Column, new: Column, tolerance: float = POINT_TOLERANCE) -> Column:
    """Check whether two numbers differ by more than ``tolerance``, or exactly one of them is null."""
    return coalesce(F.abs(old - new) > tolerance, old.isNull() != new.isNull())


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0.0))


def error_metrics(
    projected_col: str, actual_col: str, suffix: str = ""
) -> list[Column]:
    """Return aggregates for mean absolute error (``mae``) and root mean squared error (``rmse``)."""
    error = col(projected_col) - col(actual_col)
    return [
        avg(F.abs(error)).alias(f"mae{suffix}"),
        sqrt(avg(error * error)).alias(f"rmse{suffix}"),
    ]


def improvement_pct(baseline_error_col: str, error_col: str) -> Column:
    """Return the percentage reduction in error relative to the baseline, or null if the baseline is zero or null."""
    return try_divide(
        100 * (col(baseline_error_col) - col(error_col)), baseline_error_col
    )
