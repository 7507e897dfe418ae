"""Mobility tags: leave and return times and place signatures per subscriber.

The pings are summed up by hour and category (see ``sequence.category_hours``)
and never stored.  From there everything reduces to one row per subscriber, day
and category, carrying both the dwell and the move times.  Every later step
works on those small daily rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline import SUBSCRIBER
from towerline.functions import dwell_level, rounded_ratio
from towerline.operators.calendar import REST_DAY, WORKDAY, with_day_type
from towerline.operators.sequence import DEFAULT_CHUNK_SECONDS, category_hours, sequence_pings

TAG_COLUMNS = ["mdn", "wday_out_time", "wday_in_time", "eday_out_time", "eday_in_time",
               "wd_move_loc", "we_move_loc"]


def _moved_second(agg) -> Column:
    return agg(F.when(F.col("moved"), F.col("second_of_day")))


def daily_category_rows(hours: DataFrame) -> DataFrame:
    """One row per subscriber, day and effective category, from ``category_hours``.

    ``time_sum`` is the dwell credited to the category, ``bs_weight_mul`` the
    weight of its first ping that day.  The move columns let daily leave and
    return times be rebuilt without a second pass over the pings.
    """
    return (hours
            .groupBy(SUBSCRIBER, "day", "bs_cat_seq")
            .agg(F.sum("dwell").alias("time_sum"),
                 F.min_by("bs_weight_mul", "order").alias("bs_weight_mul"),
                 F.min("leave").alias("_leave"),
                 F.max("return").alias("_return"),
                 F.sum("moves").alias("_moves")))


def daily_dwell(daily_rows: DataFrame, calendar: DataFrame) -> DataFrame:
    return with_day_type(daily_rows, calendar).select(
        SUBSCRIBER, "day", "bs_cat_seq", "day_type", "time_sum", "bs_weight_mul")


def _with_last_day(daily: DataFrame) -> DataFrame:
    by_sub = Window.partitionBy(SUBSCRIBER)
    return daily.withColumn("last_day", F.col("day") == F.max("day").over(by_sub))


def daily_moves_from_steps(steps: DataFrame) -> DataFrame:
    """Per subscriber and day: first and last move, number of moves, last-day flag.

    ``steps`` has one row per ping with ``day``, ``day_type``,
    ``second_of_day`` and ``moved``.
    """
    daily = (steps.groupBy(SUBSCRIBER, "day", "day_type")
             .agg(F.coalesce(_moved_second(F.min), F.lit(0)).cast("long").alias("leave_sec"),
                  F.coalesce(_moved_second(F.max), F.lit(0)).cast("long").alias("return_sec"),
                  F.count_if(F.col("moved")).cast("int").alias("moves")))
    return _with_last_day(daily)


def daily_moves_from_categories(daily_rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """The same daily moves, rebuilt from ``daily_category_rows``."""
    daily = (daily_rows.groupBy(SUBSCRIBER, "day")
             .agg(F.coalesce(F.min("_leave"), F.lit(0)).cast("long").alias("leave_sec"),
                  F.coalesce(F.max("_return"), F.lit(0)).cast("long").alias("return_sec"),
                  F.sum("_moves").cast("int").alias("moves")))
    return _with_last_day(with_day_type(daily, calendar)).select(
        SUBSCRIBER, "day", "day_type", "leave_sec", "return_sec", "moves", "last_day")


def average_leave_return(daily_moves: DataFrame) -> DataFrame:
    """Rounded mean leave and return times over workdays and over rest days.

    A day counts when it has a move or is the subscriber's last day; the sums
    run over all days of the type, and an empty count divides by 1.
    """
    counted = (F.col("moves") > 0) | F.col("last_day")
    aggs = []
    for prefix, day_type in (("wday", WORKDAY), ("eday", REST_DAY)):
        of_type = F.col("day_type") == day_type
        aggs += [F.count_if(of_type & counted).cast("int").alias(f"{prefix}_days"),
                 F.coalesce(F.sum(F.when(of_type, F.col("leave_sec"))), F.lit(0)).alias(f"_{prefix}_out"),
                 F.coalesce(F.sum(F.when(of_type, F.col("return_sec"))), F.lit(0)).alias(f"_{prefix}_in")]
    sums = daily_moves.groupBy(SUBSCRIBER).agg(*aggs)
    out = [SUBSCRIBER]
    for prefix in ("wday", "eday"):
        n = F.greatest(F.col(f"{prefix}_days"), F.lit(1)).cast("long")
        out += [rounded_ratio(F.col(f"_{prefix}_out"), n).cast("long").alias(f"{prefix}_out_time"),
                rounded_ratio(F.col(f"_{prefix}_in"), n).cast("long").alias(f"{prefix}_in_time")]
    return sums.select(*out, "wday_days", "eday_days")


def category_dwell(daily_dwell_rows: DataFrame) -> DataFrame:
    """Per subscriber, sampled day type and category: dwell, days, weight, level."""
    sampled = daily_dwell_rows.where(F.col("day_type").isin(WORKDAY, REST_DAY))
    grouped = (sampled.groupBy(SUBSCRIBER, "day_type", "bs_cat_seq")
               .agg(F.sum("time_sum").cast("long").alias("total_sec"),
                    # daily rows are unique per day and category, so rows are days
                    F.count(F.lit(1)).cast("int").alias("days"),
                    F.min("bs_weight_mul").alias("weight")))
    return grouped.withColumn("level", dwell_level(F.col("total_sec"), F.col("days")))


def location_signature(category_rows: DataFrame) -> DataFrame:
    """Sum of level times weight per subscriber and day type; null if any weight is."""
    complete = F.count("weight") == F.count(F.lit(1))
    return (category_rows.groupBy(SUBSCRIBER, "day_type")
            .agg(F.when(complete, F.sum(F.col("level").cast("long") * F.col("weight")))
                 .alias("signature")))


def tags_from_days(daily_rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """The tag row of every subscriber in ``daily_category_rows``.

    Gives what ``average_leave_return`` and ``location_signature`` give, in one chain: every step
    groups by the subscriber and more, so the rows stay where they are.  A day's move times travel
    with the first of its categories.
    """
    days = (daily_rows.groupBy(SUBSCRIBER, "day")
            .agg(F.coalesce(F.min("_leave"), F.lit(0)).alias("leave_sec"),
                 F.coalesce(F.max("_return"), F.lit(0)).alias("return_sec"),
                 F.sum("_moves").alias("moves"),
                 F.collect_list(F.struct("bs_cat_seq", "time_sum", "bs_weight_mul")).alias("_categories")))
    days = _with_last_day(with_day_type(days, calendar))
    rows = days.select("*", F.posexplode("_categories").alias("_place", "_c"))
    once = F.col("_place") == 0
    counted = once & ((F.col("moves") > 0) | F.col("last_day"))
    categories = (rows.groupBy(SUBSCRIBER, "day_type", "_c.bs_cat_seq")
                  .agg(F.sum("_c.time_sum").alias("_seconds"), F.count(F.lit(1)).alias("_days"),
                       F.min("_c.bs_weight_mul").alias("_weight"), F.count_if(counted).alias("_counted"),
                       F.sum(F.when(once, F.col("leave_sec")).otherwise(0)).alias("_out"),
                       F.sum(F.when(once, F.col("return_sec")).otherwise(0)).alias("_in"))
                  .withColumn("_part", dwell_level(F.col("_seconds"), F.col("_days")).cast("long") * F.col("_weight")))

    def mean(total: str, day_type: int) -> Column:
        of_type = F.col("day_type") == day_type
        sums = F.coalesce(F.sum(F.when(of_type, F.col(total))), F.lit(0))
        n = F.coalesce(F.sum(F.when(of_type, F.col("_counted"))), F.lit(0))
        return rounded_ratio(sums, F.greatest(n, F.lit(1))).cast("long")

    def signature(day_type: int) -> Column:
        of_type = F.col("day_type") == day_type
        known = F.count_if(of_type & F.col("_weight").isNull()) == 0
        return F.when(known, F.coalesce(F.sum(F.when(of_type, F.col("_part"))), F.lit(0)))

    return categories.groupBy(F.col(SUBSCRIBER).alias("mdn")).agg(
        mean("_out", WORKDAY).alias("wday_out_time"), mean("_in", WORKDAY).alias("wday_in_time"),
        mean("_out", REST_DAY).alias("eday_out_time"), mean("_in", REST_DAY).alias("eday_in_time"),
        signature(WORKDAY).alias("wd_move_loc"), signature(REST_DAY).alias("we_move_loc"))


def with_untimed(tags: DataFrame, pings: DataFrame) -> DataFrame:
    """``tags`` with a row of zeros for each subscriber value that has no ping with a time.

    Pings without a subscriber cannot be ordered either; together they give one such row.
    """
    untimed = (pings.where(F.col(SUBSCRIBER).isNull() | F.col("start_time").isNull())
               .select(F.col(SUBSCRIBER).alias("mdn")).distinct())
    values = F.struct(*tags.columns[1:])
    zeros = F.struct(*[F.lit(0).cast("long").alias(c) for c in tags.columns[1:]])
    rows = (tags.select("mdn", values.alias("_tags"), F.lit(1).alias("_timed"))
            .unionByName(untimed.select("mdn", zeros.alias("_tags"), F.lit(0).alias("_timed"))))
    return rows.groupBy("mdn").agg(F.max_by("_tags", "_timed").alias("_tags")).select("mdn", "_tags.*")


class TaggingSteps:
    """All intermediate results of tagging one ping table, built lazily."""

    def __init__(self, pings: DataFrame, cells: DataFrame, weights: DataFrame,
                 calendar: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS):
        self.pings = pings
        self.calendar = calendar
        self.daily_rows = daily_category_rows(category_hours(pings, cells, weights, chunk_seconds))
        self.daily_dwell = daily_dwell(self.daily_rows, calendar)
        self.daily_moves = daily_moves_from_categories(self.daily_rows, calendar)
        self.averages = average_leave_return(self.daily_moves)
        self.category_dwell = category_dwell(self.daily_dwell)
        self.signatures = location_signature(self.category_dwell)
        self._inputs = (pings, cells, weights, chunk_seconds)

    @cached_property
    def tagged(self) -> DataFrame:
        """Every ping with its category, weight, dwell and move."""
        return sequence_pings(*self._inputs)

    def tags(self) -> DataFrame:
        return with_untimed(tags_from_days(self.daily_rows, self.calendar), self.pings)


def mobility_tags(pings: DataFrame, cells: DataFrame, weights: DataFrame,
                  calendar: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The seven-column tag row of every subscriber value in ``pings``."""
    return TaggingSteps(pings, cells, weights, calendar, chunk_seconds).tags()
