"""Scalar column expressions with the numeric rules the feature recipes rely on.

Missing values are NULL. Division follows IEEE rules: ``x/0`` is +-infinity
for ``x != 0`` and ``0/0`` is missing, so a single zero divisor poisons a mean
exactly as it does in a floating-point pipeline; :func:`finite_or_null` then
turns the non-finite results into NULL at the end of a recipe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# The "no date" sentinel in day-offset columns.
NO_DATE = 365243.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` with IEEE semantics: +-inf for x/0, NULL for 0/0 and missing inputs."""
    a, b = col(a), col(b)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(b == 0, F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF)))
            .otherwise(F.try_divide(a.cast("double"), b.cast("double"))))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """``a / b``, NULL when the divisor is zero or missing."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def smoothed_ratio(a: str | Column, b: str | Column, offset: float = 1.0,
                   numerator_offset: float = 0.0) -> Column:
    """``(a + numerator_offset) / (b + offset)``, the smoothed ratio forms."""
    return ieee_div(col(a) + F.lit(numerator_offset), col(b) + F.lit(offset))


def finite_or_null(c: str | Column) -> Column:
    """+-inf and NaN become NULL."""
    c = col(c)
    return F.when(~F.isnan(c) & (c != F.lit(INF)) & (c != F.lit(-INF)), c)


def null_sentinel(c: str | Column, sentinel: float = NO_DATE) -> Column:
    """The sentinel value becomes NULL."""
    c = col(c)
    return F.when(~c.eqNullSafe(F.lit(sentinel)), c)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (a missing comparison gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def positive_part(c: str | Column, missing_as_zero: bool = True) -> Column:
    """``max(c, 0)``; a missing value gives 0, or stays missing when asked."""
    c = col(c)
    if missing_as_zero:
        return F.when(c > 0, c).otherwise(F.lit(0.0))
    return F.when(c <= 0, F.lit(0.0)).otherwise(c)


def age_band(days_birth: str | Column) -> Column:
    """Age ``-days/365`` below 27, 40, 50, 65, 99 gives 1..5; anything else or missing gives 0."""
    age = -col(days_birth) / F.lit(365.0)
    return (F.when(age < 27, 1).when(age < 40, 2).when(age < 50, 3)
            .when(age < 65, 4).when(age < 99, 5).otherwise(0)).cast("int")


def ordinal(c: str | Column, ordered_values: Sequence[str]) -> Column:
    """0-based position of the value in the list; unlisted or missing gives NULL."""
    mapping = F.create_map(*[x for i, v in enumerate(ordered_values) for x in (F.lit(v), F.lit(i))])
    return F.try_element_at(mapping, col(c)).cast("int")


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum across columns, skipping missing values (0 when all are missing)."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(col(c), F.lit(0))
    return total


def present_values(cols: Sequence[str | Column]) -> Column:
    """Array of the non-missing values of the given columns (as doubles)."""
    return F.filter(F.array(*[col(c).cast("double") for c in cols]), lambda x: x.isNotNull())


def array_mean(arr: Column) -> Column:
    n = F.size(arr)
    s = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, s / n)


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, also where a function over an array refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def array_central_moment(arr: Column, k: int) -> Column:
    def moment(a: Column, m: Column) -> Column:
        s = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.pow(x - m, F.lit(float(k))))
        return F.when(F.size(a) > 0, s / F.size(a))
    return with_value(arr, lambda a: with_value(array_mean(a), lambda m: moment(a, m)))


def array_median(arr: Column) -> Column:
    """Median of an array of present values (mean of the two middle values when even)."""
    srt = F.array_sort(arr)
    n = F.size(srt)
    lo = F.element_at(srt, F.floor((n - 1) / 2).cast("int") + 1)
    hi = F.element_at(srt, F.ceil((n - 1) / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2)


def array_var_pop(arr: Column) -> Column:
    return array_central_moment(arr, 2)


def array_std_samp(arr: Column) -> Column:
    n = F.size(arr)
    return F.when(n > 1, F.sqrt(array_central_moment(arr, 2) * n / (n - 1)))


def array_kurtosis(arr: Column) -> Column:
    """Bias-corrected excess kurtosis ``((n+1) g2 + 6)(n-1) / ((n-2)(n-3))``.

    0 for a constant row, NULL when fewer than four values are present.
    """
    def kurtosis(a: Column, m2: Column) -> Column:
        n = F.size(a).cast("double")
        g2 = array_central_moment(a, 4) / (m2 * m2) - 3
        corrected = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
        return F.when(n < 4, F.lit(None).cast("double")).when(m2 == 0, F.lit(0.0)).otherwise(corrected)
    return with_value(arr, lambda a: with_value(array_central_moment(a, 2), lambda m2: kurtosis(a, m2)))


def right_closed_bin(c: str | Column, edges: Sequence[float]) -> Column:
    """Index of the right-closed interval ``(e[i], e[i+1]]`` holding the value; NULL outside."""
    c = col(c)
    expr = None
    for i in range(len(edges) - 1):
        cond = (c > F.lit(edges[i])) & (c <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
