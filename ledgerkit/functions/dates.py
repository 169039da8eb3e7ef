"""Date columns: the two text formats and the calendar's day and week rules.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and can be used from SQL through ``register_sql_functions``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_mmddyyyy(c: ColumnOrName) -> Column:
    """Month/day/year text, such as ``11/21/2006``; the time of day is dropped."""
    return F.date_format(_col(c), "MM/dd/yyyy")


def format_yyyymmdd(c: ColumnOrName) -> Column:
    """Year, month and day without separators, such as ``20061121``."""
    return F.date_format(_col(c), "yyyyMMdd")


def day_suffix(c: ColumnOrName) -> Column:
    """Day of month with its English ordinal suffix: ``1st``, ``22nd``, ``13th``."""
    day = F.dayofmonth(_col(c))
    last = day % 10
    suffix = (F.when(day.isin(11, 12, 13), F.lit("th"))
              .when(last == 1, F.lit("st"))
              .when(last == 2, F.lit("nd"))
              .when(last == 3, F.lit("rd"))
              .otherwise(F.lit("th")))
    return F.concat(day.cast("string"), suffix)


def week_of_year(c: ColumnOrName) -> Column:
    """Week number where week 1 holds 1 January and every Sunday starts a new week.

    Values reach 54 in some years; this is not the ISO week. The first week is
    shortened by the weekday of 1 January (Sunday = 1 ... Saturday = 7), so the
    week is ``(day_of_year + weekday(1 Jan) - 2) div 7 + 1``.
    """
    d = F.to_date(_col(c))
    jan1 = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


SQL_FUNCTIONS = {
    "format_mmddyyyy": "date_format(ts, 'MM/dd/yyyy')",
    "format_yyyymmdd": "date_format(ts, 'yyyyMMdd')",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``format_mmddyyyy(ts)`` and ``format_yyyymmdd(ts)`` callable from Spark SQL."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ts TIMESTAMP_NTZ) "
                  f"RETURNS STRING RETURN {body}")


def wall_clock_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock (``timestamp_ntz``) value.

    Computed from the calendar fields, so no session time zone (and no
    daylight-saving shift) enters the result.
    """
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (days * F.lit(86_400_000_000) + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def wall_clock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a date or naive datetime, free of any time zone."""
    return F.lit(value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value} 00:00:00") \
        .cast("timestamp_ntz")
