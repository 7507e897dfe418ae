"""Web traffic: cohort extraction, rollups and per-subscriber reports.

Usage records are 5-minute windows of traffic.  Sums use Spark's partial
aggregation, so even a record line repeated across a large share of the
table reduces to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from towerline.functions import parse_wall_time
from towerline.operators.broadcast import MAX_BROADCAST_IDS, bounded_broadcast

USAGE_KEYS = ["mdn", "starttime", "endtime", "destinationurl", "url_type", "host", "site"]
USAGE_COLUMNS = USAGE_KEYS + ["download_bytes", "upload_bytes", "datelabel", "loadstamp"]
# What an extraction leaves: bytes per load partition and group.
COHORT_USAGE = StructType([StructField(c, StringType()) for c in ("datelabel", "loadstamp", *USAGE_KEYS)]
                          + [StructField(c, LongType()) for c in ("download_bytes", "upload_bytes")])
# Idle time that ends a usage session, in seconds.
SESSION_GAP_SECONDS = 1800


def total(c: str) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def usage_rollup(usage: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Bytes summed per subscriber, window, URL, type, host and site."""
    return (usage.groupBy(*extra_keys, *USAGE_KEYS)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("download_bytes").alias("download_bytes"),
                 F.sum("upload_bytes").alias("upload_bytes")))


def join_cohort(usage: DataFrame, cohort: DataFrame) -> DataFrame:
    """Inner join on ``mdn = dev_no``: an id listed n times gives n copies."""
    ids = bounded_broadcast(cohort.where(F.col("dev_no").isNotNull()).select("dev_no"),
                            MAX_BROADCAST_IDS)
    return usage.join(ids, usage["mdn"] == ids["dev_no"], "inner").drop("dev_no")


def cohort_usage(usage: DataFrame, cohort: DataFrame) -> DataFrame:
    """Cohort bytes per partition and group, as the extraction writes them.

    The cohort is folded into a count per id before joining, so a repeated
    id multiplies the sums instead of the rows.
    """
    multiplicity = (cohort.where(F.col("dev_no").isNotNull())
                    .groupBy("dev_no").agg(F.count(F.lit(1)).alias("_copies")))
    joined = usage.join(bounded_broadcast(multiplicity, MAX_BROADCAST_IDS),
                        usage["mdn"] == multiplicity["dev_no"], "inner")
    return (joined.groupBy("datelabel", "loadstamp", *USAGE_KEYS)
            .agg(F.sum(F.col("download_bytes") * F.col("_copies")).alias("download_bytes"),
                 F.sum(F.col("upload_bytes") * F.col("_copies")).alias("upload_bytes")))


def with_start(usage: DataFrame) -> DataFrame:
    return usage.withColumn("_start", parse_wall_time("starttime"))


def subscriber_daily_traffic(usage: DataFrame) -> DataFrame:
    """Records, bytes and distinct sites per subscriber and day of use."""
    valid = with_start(usage).where(F.col("mdn").isNotNull() & F.col("_start").isNotNull())
    return (valid.groupBy("mdn", F.to_date("_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 total("download_bytes").alias("download_bytes"),
                 total("upload_bytes").alias("upload_bytes"),
                 F.count_distinct("site").alias("sites")))


def host_key(host: str) -> Column:
    """A host name in lower case without the white space around it."""
    return F.lower(F.regexp_replace(host, r"^\s+|\s+$", ""))


def clean_usage(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usage with typed times under the day it happened, each record once; and the rows set aside, with a ``reason``.

    A row is set aside for the first of these that holds: it has no ``mdn``, an invalid ``starttime`` or
    ``endtime``, or an ``endtime`` before its ``starttime`` (``order``).  Load day and slot are dropped, so
    copies that came in different loads count as repeats.
    """
    start, end = parse_wall_time("starttime"), parse_wall_time("endtime")
    reason = (F.when(F.col("mdn").isNull(), "mdn").when(start.isNull(), "starttime").when(end.isNull(), "endtime")
              .when(end < start, "order"))
    checked = usage.withColumn("reason", reason)
    kept = checked.where(F.col("reason").isNull()).select(
        F.to_date(start).alias("day"), "mdn", start.alias("starttime"), end.alias("endtime"), "destinationurl", "url_type",
        host_key("host").alias("host"), "site", "download_bytes", "upload_bytes")
    return kept.distinct(), checked.where(F.col("reason").isNotNull())


def subscriber_traffic(usage: DataFrame) -> DataFrame:
    """Records, active days, distinct sites and bytes of each subscriber.

    A subscriber's rows are first summed up by day and site, so few are left to count.
    """
    by_site = (usage.where(F.col("mdn").isNotNull())
               .groupBy("mdn", F.to_date(parse_wall_time("starttime")).alias("_day"), "site")
               .agg(F.count(F.lit(1)).alias("_n"), total("download_bytes").alias("_down"), total("upload_bytes").alias("_up")))
    return by_site.groupBy("mdn").agg(
        F.sum("_n").alias("records"), F.count_distinct("_day").alias("active_days"), F.count_distinct("site").alias("sites"),
        F.sum("_down").alias("download_bytes"), F.sum("_up").alias("upload_bytes"))


def site_traffic_daily(usage: DataFrame) -> DataFrame:
    """Records, subscribers and bytes per load day and normalised host."""
    return (usage.where(F.col("host").isNotNull())
            .groupBy("datelabel", host_key("host").alias("host_key"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("mdn").alias("subscribers"),
                 total("download_bytes").alias("download_bytes"),
                 total("upload_bytes").alias("upload_bytes")))


def top_sites_per_subscriber(usage: DataFrame, k: int = 3) -> DataFrame:
    """Each subscriber's ``k`` sites with the most downloaded bytes."""
    per_site = (usage.where(F.col("mdn").isNotNull() & F.col("site").isNotNull())
                .groupBy("mdn", "site").agg(total("download_bytes").alias("download_bytes")))
    rank = F.row_number().over(Window.partitionBy("mdn").orderBy(
        F.col("download_bytes").desc(), F.col("site").asc()))
    return (per_site.withColumn("site_rank", rank).where(F.col("site_rank") <= k)
            .select("mdn", F.col("site_rank").cast("int"), "site", "download_bytes"))


def _joined(spans: DataFrame, within: tuple[str, ...], gap_seconds: int) -> DataFrame:
    """Spans ``_s`` to ``_e`` put together where one starts at most ``gap_seconds`` after the end of all before it."""
    ordered = Window.partitionBy(*within).orderBy("_s", "_e")
    earlier_end = F.max("_e").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = earlier_end.isNull() | (F.col("_s") > earlier_end + F.make_dt_interval(secs=F.lit(gap_seconds)))
    numbered = (spans.withColumn("_open", opens.cast("int"))
                .withColumn("_session", F.sum("_open").over(
                    ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy(*within, "_session")
            .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n"), F.sum("_bytes").alias("_bytes"))
            .drop("_session"))


def usage_sessions(usage: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each subscriber's records, split by more than ``gap_seconds`` idle.

    Records are first joined within each hour, then these spans over a subscriber's whole history.
    Both steps follow one rule, since a span ends with the last of its records.  One subscriber's
    records are thus spread over many tasks, and identical windows are folded before that.
    """
    timed = (usage
             .select("mdn", parse_wall_time("starttime").alias("_s"),
                     parse_wall_time("endtime").alias("_e"), "download_bytes")
             .where(F.col("mdn").isNotNull() & F.col("_s").isNotNull()
                    & F.col("_e").isNotNull() & (F.col("_e") >= F.col("_s"))))
    windows = (timed.groupBy("mdn", "_s", "_e")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("download_bytes").alias("_bytes"))
               .withColumn("_day", F.to_date("_s")).withColumn("_hour", F.hour("_s")))
    by_hour = _joined(windows, ("mdn", "_day", "_hour"), gap_seconds).drop("_day", "_hour")
    return _joined(by_hour, ("mdn",), gap_seconds).select(
        "mdn", F.col("_s").alias("session_start"), F.col("_e").alias("session_end"), F.col("_n").alias("records"),
        F.coalesce("_bytes", F.lit(0)).cast("long").alias("download_bytes"))


def usage_dedupe(usage: DataFrame) -> DataFrame:
    """One row per distinct record over all columns, with its number of copies."""
    return usage.groupBy(*USAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _label_date(c: str) -> Column:
    return F.when(F.col(c).rlike(r"^\d{8}$"), F.try_to_date(F.col(c), "yyyyMMdd"))


def late_usage_rows(usage: DataFrame) -> DataFrame:
    """Per load partition: rows, rows dated before the load day, and the largest lag."""
    start_day = F.to_date(parse_wall_time("starttime"))
    lag_days = F.datediff(_label_date("datelabel"), start_day)
    late = F.coalesce(lag_days > 0, F.lit(False))
    return (usage.groupBy("datelabel", "loadstamp")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(late).alias("late_rows"),
                 F.coalesce(F.max(F.when(late, lag_days)), F.lit(0)).cast("int")
                 .alias("max_days_late")))


def usage_quality_report(usage: DataFrame) -> DataFrame:
    """Per load partition: nulls, repeats, invalid times and inverted windows.

    Rows are first folded to distinct records with a copy count; every check
    depends only on the record, so the second pass weighs each by its copies.
    """
    distinct = usage_dedupe(usage)
    s, e = parse_wall_time("starttime"), parse_wall_time("endtime")
    copies = F.col("copies")

    def weighted(flag: Column) -> Column:
        return F.coalesce(F.sum(F.when(flag, copies).otherwise(0)), F.lit(0)).cast("long")

    return (distinct.groupBy("datelabel", "loadstamp")
            .agg(F.sum(copies).cast("long").alias("rows"),
                 weighted(F.col("mdn").isNull()).alias("null_mdn"),
                 weighted(F.col("host").isNull()).alias("null_host"),
                 weighted(F.col("site").isNull()).alias("null_site"),
                 weighted(F.col("destinationurl").isNull()).alias("null_url"),
                 weighted(F.col("download_bytes").isNull()).alias("null_bytes"),
                 (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
                 weighted(s.isNull() | e.isNull()).alias("bad_time"),
                 weighted(s.isNotNull() & e.isNotNull() & (e < s)).alias("inverted")))


def hourly_url_type_mix(usage: DataFrame) -> DataFrame:
    """Records and bytes per hour of day and URL type, with the type's share of the hour."""
    valid = with_start(usage).where(F.col("_start").isNotNull())
    per_type = (valid.groupBy(F.hour("_start").alias("hour"), "url_type")
                .agg(F.count(F.lit(1)).alias("records"),
                     total("download_bytes").alias("download_bytes")))
    hour_total = F.sum("records").over(Window.partitionBy("hour"))
    return per_type.withColumn("share", F.col("records") / hour_total)
