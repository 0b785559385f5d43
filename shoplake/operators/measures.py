"""Small building blocks shared by marts and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band(value: Column, cuts: list[tuple[float, str]], default: str | None) -> Column:
    """First ``(threshold, label)`` with ``value >= threshold`` gives the label, else ``default``."""
    out = None
    for threshold, label in cuts:
        cond = value >= F.lit(threshold)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(c: Column, places: int, precision: int = 38) -> Column:
    """Decimal rounding half away from zero, typed ``decimal(precision, places)``."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def data_max_date(df: DataFrame, col: str) -> Column:
    """The newest value of ``col`` in ``df`` as a scalar column (an uncorrelated subquery)."""
    return df.select(F.max(col)).scalar()


def within_trailing_months(date_col: Column, anchor: Column, months: int) -> Column:
    """Dates on or after ``anchor`` minus ``months`` calendar months (month ends clamp)."""
    return date_col >= F.add_months(anchor, -months)


def between_dates(date_col: Column, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (date_col >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (date_col <= F.lit(end).cast("date"))
    return cond


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The sort is a top-k (``TakeOrderedAndProject``), so only k rows per task
    travel to the final merge.
    """
    from pyspark.sql.window import Window

    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
