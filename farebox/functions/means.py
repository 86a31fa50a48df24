"""Means that are exact before rounding half up, at the speed of long sums.

A double average depends on summation order and rounds ties the binary way
(1.005 becomes 1.00).  Reports here average exactly instead.  Each value is
split into its whole part and its fraction in millionths, both ``bigint``;
they are summed as plain longs, which keeps the per-row work in generated
code and pre-aggregates map-side.  Only the final per-group step divides the
exact total by the count with integer arithmetic and rounds half up (away
from zero).  Values with up to six decimals and below 10^12 in size are exact.
NaN, infinities and larger values are summed in floating point and added at the
end, so every value counts and only groups with such values lose exactness.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000
EXACT_BELOW = 1e12


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


#: The parts of a mean, in the order in which exact_parts gives and mean_from_parts takes them.
PARTS = ("whole", "micro", "rest", "n")


def exact_parts(column: Column | str, times: Column | None = None) -> tuple[Column, Column, Column, Column]:
    """Aggregates (sum of whole parts, sum of millionths, sum of values beyond the exact range, count of values).

    ``times``, a whole number, says how often the value of a row counts.
    """
    x = _col(column).cast("double")
    if times is not None:
        x, times = F.when(times > 0, x), times.cast("long")
    exact = F.when(F.abs(x) < EXACT_BELOW, x)
    micro = F.rint((exact - F.floor(exact)) * MICRO).cast("long")
    rest = F.when(F.abs(x) >= EXACT_BELOW, x)
    if times is None:
        return F.sum(F.floor(exact)), F.sum(micro), F.sum(rest), F.count(x)
    count = F.coalesce(F.sum(F.when(x.isNotNull(), times)), F.lit(0))
    return F.sum(F.floor(exact) * times), F.sum(micro * times), F.sum(rest * times), count


def mean_from_parts(whole_sum: Column, micro_sum: Column, rest_sum: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half up to ``scale`` decimals, as a double; NULL for no values.

    ``rest_sum`` is NULL where every value was in the exact range.
    """
    if not 0 <= scale <= 6:
        raise ValueError("scale must be between 0 and 6")
    whole_sum, micro_sum = F.coalesce(whole_sum, F.lit(0)), F.coalesce(micro_sum, F.lit(0))
    total = whole_sum.cast("decimal(38,0)") * F.lit(MICRO) + micro_sum.cast("decimal(38,0)")
    step = count.cast("decimal(38,0)") * F.lit(10 ** (6 - scale))
    units = F.call_function("div", F.abs(total) * 2 + step, step * 2)
    signed = F.when(total < 0, -units).otherwise(units)
    exact = F.when(count > 0, signed / F.lit(10**scale)).cast("double")
    rough = F.round((total.cast("double") / MICRO + rest_sum) / count, scale)
    return F.when(rest_sum.isNull(), exact).otherwise(rough)


def exact_mean(column: Column | str, scale: int = 2) -> Column:
    """Aggregate: exact mean of ``column`` rounded half up to ``scale`` decimals."""
    return mean_from_parts(*exact_parts(column), scale=scale)


def float_mean(column: Column | str, scale: int = 2) -> Column:
    """Aggregate: plain floating-point mean, rounded -- may be off by one unit."""
    return F.round(F.avg(_col(column)), scale)


# The same mean in Spark SQL text, for statements run with spark.sql.
_EXACT_SQL = "CASE WHEN abs({x}) < 1e12 THEN {x} END"
_TOTAL_SQL = (
    f"(CAST(coalesce(SUM(FLOOR({_EXACT_SQL})), 0) AS DECIMAL(38,0)) * 1000000"
    f" + CAST(coalesce(SUM(CAST(RINT(({_EXACT_SQL} - FLOOR({_EXACT_SQL})) * 1000000) AS BIGINT)), 0) AS DECIMAL(38,0)))"
)
_REST_SQL = "SUM(CASE WHEN abs({x}) >= 1e12 THEN {x} END)"
EXACT_MEAN_SQL = f"""CASE
  WHEN COUNT({{x}}) = 0 THEN NULL
  WHEN {_REST_SQL} IS NOT NULL THEN ROUND((CAST({_TOTAL_SQL} AS DOUBLE) / 1000000 + {_REST_SQL}) / COUNT({{x}}), 2)
  ELSE CAST(SIGN({_TOTAL_SQL})
    * ((abs({_TOTAL_SQL}) * 2 + CAST(COUNT({{x}}) AS DECIMAL(38,0)) * 10000)
       DIV (CAST(COUNT({{x}}) AS DECIMAL(38,0)) * 20000)) / 100 AS DOUBLE)
END"""
