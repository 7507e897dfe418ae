"""Tagging jobs over a folder of tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  The steps of the tagging are exposed one by one so that each
can be inspected, and the jobs at the end write the tag tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerline import SUBSCRIBER
from towerline.operators import cells as cell_ops
from towerline.operators import sequence as seq
from towerline.operators import tagging as tag_ops
from towerline.operators.broadcast import MAX_BROADCAST_IDS, bounded_broadcast
from towerline.operators.calendar import sample_calendar, weekday_calendar
from towerline.session import new_work_dir
from towerline.sources import sinks
from towerline.sources.tables import Tables

# Accuracy of the approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _steps(spark: SparkSession, base_dir: str, population: str = "pings",
           calendar: DataFrame | None = None) -> tag_ops.TaggingSteps:
    t = Tables(spark, base_dir)
    pings = t.pings if population == "pings" else t.guess_pings
    return tag_ops.TaggingSteps(pings, t.cell_catalog, t.category_weights,
                                calendar if calendar is not None else sample_calendar(spark))


def cell_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cell_ops.cell_resolution(t.pings, t.cell_catalog)


def ping_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return seq.ping_categories(t.pings, t.cell_catalog, t.category_weights)


def ping_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    return seq.ping_steps(Tables(spark, base_dir).pings, sample_calendar(spark))


def daily_leave_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return _steps(spark, base_dir).daily_moves


def average_leave_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_ops.average_leave_return(daily_leave_return(spark, base_dir))


def daily_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    return _steps(spark, base_dir).daily_dwell


def category_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    return _steps(spark, base_dir).category_dwell


def location_signature(spark: SparkSession, base_dir: str) -> DataFrame:
    return _steps(spark, base_dir).signatures


def category_time_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of a subscriber's dwell on a sampled day type."""
    rows = _steps(spark, base_dir).category_dwell
    total = F.sum("total_sec").over(Window.partitionBy(SUBSCRIBER, "day_type"))
    return rows.select(SUBSCRIBER, "day_type", "bs_cat_seq", "total_sec",
                       F.when(total != 0, F.col("total_sec") / total).alias("share"))


def approx_dwell_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive dwell per category."""
    tagged = _steps(spark, base_dir).tagged.where(F.col("dwell") > 0)
    q = F.percentile_approx("dwell", [0.5, 0.9], QUANTILE_ACCURACY)
    return (tagged.groupBy("bs_cat_seq")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("bs_cat_seq", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


@dataclass
class TaggingRun:
    """Where a tagging run wrote its tags and what it set aside."""

    tags_path: str
    null_time_path: str
    null_time_pings: int


def tag_population(spark: SparkSession, pings: DataFrame, cells: DataFrame,
                   weights: DataFrame, calendar: DataFrame, target: str) -> TaggingRun:
    """Tag every subscriber of ``pings`` and append the rows to ``target``.

    Pings without a time cannot be ordered; each run writes them aside to its
    own folder under ``<target>_null_time`` and counts them.  Only subscribers
    missing from the target are appended, so a run restarted after a stop
    completes the table with one row per subscriber.
    """
    null_time = pings.where(F.col("start_time").isNull())
    null_time_path = f"{target}_null_time/run={uuid.uuid4().hex[:12]}"
    null_time.write.parquet(null_time_path)
    null_count = spark.read.parquet(null_time_path).count()
    done = sinks.try_read(spark, target)
    if done is not None:
        tagged = bounded_broadcast(done.select(F.col("mdn").alias("_tagged")).distinct(), MAX_BROADCAST_IDS)
        pings = pings.join(tagged, F.col(SUBSCRIBER).eqNullSafe(F.col("_tagged")), "left_anti")
    tags = tag_ops.mobility_tags(pings, cells, weights, calendar)
    sinks.append_missing(spark, tags, target, "mdn")
    return TaggingRun(target, null_time_path, null_count)


def _run_tags(spark: SparkSession, base_dir: str, population: str,
              calendar: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    pings = t.pings if population == "pings" else t.guess_pings
    target = f"{new_work_dir(spark, population + '_tags')}/tags"
    run = tag_population(spark, pings, t.cell_catalog, t.category_weights,
                         calendar if calendar is not None else sample_calendar(spark), target)
    return spark.read.parquet(run.tags_path)


def mobility_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags of the ping table, appended to a tags table and read back."""
    return _run_tags(spark, base_dir, "pings")


def mobility_tags_guess(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags of the population to be predicted, in a separate table."""
    return _run_tags(spark, base_dir, "guess_pings")


def mobility_tags_full_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags with every weekday of July 2016 a workday and every weekend day a rest day."""
    return _run_tags(spark, base_dir, "pings", weekday_calendar(spark, "2016-07-01", "2016-07-31"))


def merge_mobility_tags(spark: SparkSession, base_dir: str,
                        first_load_until: str = "20160728") -> DataFrame:
    """Tag an early load, then merge tags recomputed over all loads by mdn."""
    t = Tables(spark, base_dir)
    calendar = sample_calendar(spark)
    base = f"{new_work_dir(spark, 'merged_tags')}/tags"
    early = t.pings.where(F.col("datelabel") <= first_load_until)
    sinks.write_version(spark, tag_ops.mobility_tags(early, t.cell_catalog, t.category_weights,
                                                     calendar), base)
    full = tag_ops.mobility_tags(t.pings, t.cell_catalog, t.category_weights, calendar)
    sinks.upsert(spark, full, base, "mdn")
    return sinks.read_current(spark, base)


def tagging_match_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row summarising how the tagging resolved the pings."""
    steps = _steps(spark, base_dir)
    ping_counts = steps.tagged.agg(
        F.count_if(F.col("exact")).alias("exact_pings"),
        F.count_if(F.col("hit") & ~F.col("exact")).alias("fallback_pings"),
        F.count_if(~F.col("hit")).alias("unmatched_pings"),
        F.count_if(F.col("defaulted")).alias("defaulted_pings"),
        F.count_if(F.col("bs_weight_mul").isNull()).alias("null_weight_pings"),
        F.count_if(F.col("moved")).alias("moves")).first()
    null_time = steps.pings.where(F.col("start_time").isNull()).count()
    last_days = steps.daily_moves.where(
        F.col("last_day") & F.col("day_type").isin(0, 1) & (F.col("moves") == 0)).count()
    row = (null_time, *ping_counts, last_days)
    return spark.createDataFrame(
        [row], "null_time_pings bigint, exact_pings bigint, fallback_pings bigint, "
               "unmatched_pings bigint, defaulted_pings bigint, null_weight_pings bigint, "
               "moves bigint, sampled_last_days bigint")


def distinct_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return (Tables(spark, base_dir).pings.groupBy(SUBSCRIBER)
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.count("start_time").alias("timed_pings"),
                 F.min("start_time").alias("first_time"),
                 F.max("start_time").alias("last_time")))


def catalog_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cell_ops.catalog_conflicts(Tables(spark, base_dir).cell_catalog)


def unknown_station_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cell_ops.unknown_station_report(t.pings, t.cell_catalog)


def tag_stability(spark: SparkSession, base_dir: str,
                  first_load_until: str = "20160728") -> DataFrame:
    """How much each subscriber's tags move between an early load and the full month.

    For subscribers tagged both from the pings loaded up to ``first_load_until``
    and from all pings: the absolute shift of each time column in seconds,
    and whether each signature changed (a null and a value counting as a change).
    """
    t = Tables(spark, base_dir)
    calendar = sample_calendar(spark)
    early = tag_ops.mobility_tags(t.pings.where(F.col("datelabel") <= first_load_until),
                                  t.cell_catalog, t.category_weights, calendar)
    full = tag_ops.mobility_tags(t.pings, t.cell_catalog, t.category_weights, calendar)
    e = early.select(*[F.col(c).alias(f"e_{c}") for c in early.columns])
    joined = full.join(e, full["mdn"].eqNullSafe(e["e_mdn"]))
    times = ["wday_out_time", "wday_in_time", "eday_out_time", "eday_in_time"]
    return joined.select(
        "mdn",
        *[F.abs(F.col(c) - F.col(f"e_{c}")).alias(c.replace("_time", "_shift")) for c in times],
        *[(~F.col(c).eqNullSafe(F.col(f"e_{c}"))).alias(f"{c}_changed")
          for c in ("wd_move_loc", "we_move_loc")])
