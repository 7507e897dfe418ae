"""Calendars that label days as workdays (0), rest days (1) or unsampled (2)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.operators.broadcast import bounded_broadcast

WORKDAY = 0
REST_DAY = 1
UNSAMPLED = 2

# The four sampled days of the original study: two workdays and two rest days.
SAMPLE_DAYS = {
    "2016-07-26": WORKDAY,
    "2016-07-28": WORKDAY,
    "2016-07-30": REST_DAY,
    "2016-07-31": REST_DAY,
}


def calendar_from_dict(spark: SparkSession, days: dict[str, int]) -> DataFrame:
    """A calendar table ``(day date, day_type int)`` from explicit dates."""
    rows = [(dt.date.fromisoformat(d), t) for d, t in days.items()]
    return spark.createDataFrame(rows, "day date, day_type int")


def sample_calendar(spark: SparkSession) -> DataFrame:
    return calendar_from_dict(spark, SAMPLE_DAYS)


def weekday_calendar(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """Every day of an inclusive range: Monday to Friday type 0, weekends type 1."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day"))
    weekend = F.dayofweek("day").isin(1, 7)
    return days.select("day", F.when(weekend, REST_DAY).otherwise(WORKDAY).cast("int").alias("day_type"))


def with_day_type(df: DataFrame, calendar: DataFrame, day_col: str = "day") -> DataFrame:
    """Attach ``day_type`` by day; days missing from the calendar are type 2."""
    cal = bounded_broadcast(calendar.select(F.col("day").alias("_cal_day"),
                                            F.col("day_type").alias("_cal_type")))
    return (df.join(cal, F.col(day_col) == F.col("_cal_day"), "left")
              .withColumn("day_type", F.coalesce(F.col("_cal_type"), F.lit(UNSAMPLED)).cast("int"))
              .drop("_cal_day", "_cal_type"))


def date_spine(spark: SparkSession, begin: str, end: str) -> DataFrame:
    """One row per calendar day from ``begin`` to ``end`` inclusive, both ``yyyyMMdd``.

    Columns ``day`` (date) and ``day_label`` (``yyyyMMdd`` text).  A reversed
    range gives no rows.
    """
    first = F.to_date(F.lit(begin), "yyyyMMdd")
    last = F.to_date(F.lit(end), "yyyyMMdd")
    days = spark.range(1).select(
        F.explode(F.when(first <= last, F.sequence(first, last))).alias("day"))
    return days.select("day", F.date_format("day", "yyyyMMdd").alias("day_label"))
