"""Column expressions shared by every analysis.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An order day is written 'yyyy-MM-dd', optionally followed by a space or 'T'
# and a time of day 'HH:mm:ss'. Anything else (leading spaces, other layouts,
# junk words) is not a date.
ORDER_DAY_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)


def order_day(text: Column) -> Column:
    """The calendar date named by an order-date text, or NULL.

    The text must match ``ORDER_DAY_PATTERN`` exactly and its first ten
    characters must be a real calendar date (so 2023-02-30 is NULL).
    """
    # After the pattern check the first ten characters are 'yyyy-MM-dd', so the
    # fast string-to-date cast applies; it yields NULL for impossible dates.
    return F.when(text.rlike(ORDER_DAY_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def nan_to_null(x: Column) -> Column:
    """NaN becomes NULL, since Spark sorts NaN above every number."""
    return F.when(~F.isnan(x), x)


def unit_price(gmv: Column, quantity: Column) -> Column:
    """Line total divided by units; NULL when units are 0 or either side is NULL."""
    return F.try_divide(gmv, quantity.cast("double"))


def cents(x: Column) -> Column:
    """A two-decimal money value as a whole number of cents."""
    return F.round(x * 100).cast("long")


def money_sum(x: Column) -> Column:
    """Exact sum of two-decimal money values, 0 when there are none.

    Summing whole cents as ``long`` keeps the result independent of how rows
    are partitioned (double addition is not associative) and stays in codegen.
    """
    return F.coalesce(F.sum(cents(x)), F.lit(0)).cast("double") / 100.0


def money_sum_cents(x: Column) -> Column:
    """Exact sum of money values in cents (``long``), 0 when there are none."""
    return F.coalesce(F.sum(cents(x)), F.lit(0))


def line_count(lines: DataFrame, present: str | None = None) -> Column:
    """Number of order lines in a group, or of those with a value in ``present``.

    ``lines`` may be order lines, or rows that each stand for ``n_lines`` of them
    with equal keys (``orderlens.operators.grains``).
    """
    one = F.col("n_lines") if "n_lines" in lines.columns else F.lit(1)
    if present is not None:
        one = F.when(F.col(present).isNotNull(), one)
    return F.coalesce(F.sum(one), F.lit(0)) if "n_lines" in lines.columns else F.count(one)


def mean_line_value(lines: DataFrame) -> Column:
    """Mean ``placed_gmv`` of the order lines in a group, nulls skipped; for either kind of ``lines``."""
    if "n_values" in lines.columns:
        return F.try_divide(F.sum("placed_gmv"), F.sum("n_values").cast("double"))
    return F.avg("placed_gmv")


def safe_div(a: Column, b: Column) -> Column:
    """``a / b`` as double, NULL when ``b`` is 0 or either is NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL when either side is constant or fewer than two pairs exist, instead of
    the division error ANSI mode raises.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def month_label(day: Column) -> Column:
    """Calendar month of a date as 'yyyy-MM'."""
    return F.date_format(day, "yyyy-MM")


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date (cheap to group on; format the
    label with ``month_label`` after aggregating)."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding ``day``."""
    return F.date_trunc("week", day).cast("date")


def week_label(monday: Column) -> Column:
    """'yyyy-MM-dd/yyyy-MM-dd' from Monday to Sunday."""
    return F.concat_ws(
        "/", F.date_format(monday, "yyyy-MM-dd"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")
    )


def weekday_monday0(day: Column) -> Column:
    """Day of the week with Monday as 0 and Sunday as 6."""
    return F.weekday(day)


def month_index(day: Column) -> Column:
    """Months since year 0, so differences are calendar-month offsets."""
    return F.year(day) * 12 + F.month(day) - 1
