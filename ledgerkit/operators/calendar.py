"""Calendar dimension: one row per day of the requested years.

The day rows come from ``sequence``/``explode`` over each year, so the work is
spread over the (few) distinct years and needs no numbers table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.dates import day_suffix, week_of_year

CALENDAR_COLUMNS = [
    "date", "calendar_year", "calendar_month", "calendar_day", "day_name", "day_name_short",
    "day_num_in_week", "day_num_in_month", "day_num_in_year", "day_suffix", "week_of_year",
    "fiscal_period", "fiscal_quarter", "fiscal_year", "fiscal_year_period",
]


def calendar_columns(d: Column) -> list[Column]:
    """The calendar attributes of date column ``d``, in table order."""
    return [
        d.alias("date"),
        F.year(d).alias("calendar_year"),
        F.month(d).alias("calendar_month"),
        F.dayofmonth(d).alias("calendar_day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.dayofweek(d).alias("day_num_in_week"),
        F.dayofmonth(d).alias("day_num_in_month"),
        F.dayofyear(d).alias("day_num_in_year"),
        day_suffix(d).alias("day_suffix"),
        week_of_year(d).alias("week_of_year"),
        F.month(d).alias("fiscal_period"),
        F.quarter(d).alias("fiscal_quarter"),
        F.year(d).alias("fiscal_year"),
        F.date_format(d, "yyyyMM").alias("fiscal_year_period"),
    ]


def calendar_for_years(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Calendar rows for every distinct non-null year in ``years``."""
    y = F.col(year_col).cast("int")
    days = (years.select(y.alias("year")).where(F.col("year").isNotNull()).distinct()
            .select(F.explode(F.sequence(F.make_date("year", F.lit(1), F.lit(1)),
                                         F.make_date("year", F.lit(12), F.lit(31)))).alias("d")))
    return days.select(*calendar_columns(F.col("d")))


def calendar_for_dates(dates: DataFrame, date_col: str) -> DataFrame:
    """Calendar rows for every year in which ``date_col`` holds a value."""
    return calendar_for_years(dates.select(F.year(F.col(date_col)).alias("year")))


def calendar_for_date(spark: SparkSession, day: dt.date | str) -> DataFrame:
    """Calendar rows for the whole year of one given date."""
    value = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return calendar_for_years(spark.range(1).select(F.lit(value.year).alias("year")))
