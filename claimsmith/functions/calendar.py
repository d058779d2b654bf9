"""Calendar dimension generated from a date range."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.functions.columns import as_date

# Default calendar range; the end date itself is not part of the spine.
CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)

# English month and weekday names; weekdays start on Sunday (0).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Text of the date key of a date outside the calendar.
MISSING_DATE_KEY = "19000101"


def _d(value: _dt.date | str) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, start: _dt.date | str = CALENDAR_START,
               end: _dt.date | str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``."""
    start, end = _d(start), _d(end)
    days = (end - start).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def date_key(d: Column) -> Column:
    """Date key: the date as 'yyyy-MM-dd' text."""
    return F.date_format(d, "yyyy-MM-dd")


def date_key_in_calendar(d: Column, start: _dt.date | str = CALENDAR_START,
                         end: _dt.date | str = CALENDAR_END) -> Column:
    """The calendar's key for ``d``, or the missing-date key when ``d`` is NULL
    or outside the spine.  The spine is contiguous, so a range test gives the
    same answer as a lookup join without shuffling the facts."""
    inside = (d >= F.lit(_d(start))) & (d < F.lit(_d(end)))
    return F.when(inside, date_key(d)).otherwise(F.lit(MISSING_DATE_KEY))


def _name_of(index: Column, names: list[str]) -> Column:
    expr = None
    for i, n in enumerate(names):
        expr = F.when(index == i, F.lit(n)) if expr is None else expr.when(index == i, F.lit(n))
    return expr


def calendar_parts(d: Column) -> dict[str, Column]:
    """Year, quarter, month, day of month, weekday (Sunday = 0), ISO week,
    fiscal copies (fiscal year = calendar year) and the weekend flag."""
    dow = F.dayofweek(d) - 1
    return {
        "year": F.year(d), "quarter": F.quarter(d), "month": F.month(d),
        "day_of_month": F.dayofmonth(d), "day_of_week": dow, "week_of_year": F.weekofyear(d),
        "fiscal_year": F.year(d), "fiscal_quarter": F.quarter(d), "is_weekend": dow.isin(0, 6),
    }


def calendar_labels(d: Column) -> dict[str, Column]:
    """Date key, English month and day names, 'yyyy-MM' and 'yyyy-Qn'."""
    return {
        "date_key": date_key(d),
        "month_name": _name_of(F.month(d) - 1, MONTH_NAMES),
        "day_name": _name_of(F.dayofweek(d) - 1, DAY_NAMES),
        "year_month": F.date_format(d, "yyyy-MM"),
        "year_quarter": F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")),
    }


def dim_date(spark: SparkSession, start: _dt.date | str = CALENDAR_START,
             end: _dt.date | str = CALENDAR_END,
             as_of: _dt.date | str | None = None) -> DataFrame:
    """Calendar dimension: keys, calendar parts, names, fiscal copies (fiscal
    year = calendar year), weekend and today flags and period labels."""
    d = F.col("full_date")
    today = as_date(as_of) if as_of is not None else F.current_date()
    parts, labels = calendar_parts(d), calendar_labels(d)
    order = ["date_key", "full_date", "year", "quarter", "month", "day_of_month", "day_of_week",
             "week_of_year", "month_name", "day_name", "fiscal_year", "fiscal_quarter", "is_weekend",
             "is_today", "year_month", "year_quarter"]
    exprs = {**parts, **labels, "full_date": d, "is_today": d == today}
    return date_spine(spark, start, end).select(*[exprs[c].alias(c) for c in order])
