"""Movement, profile and coverage jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline import SUBSCRIBER
from towerline.functions import parse_wall_time
from towerline.operators import mobility as ops
from towerline.operators import profiles as prof
from towerline.operators.broadcast import MAX_BROADCAST_IDS, bounded_broadcast
from towerline.operators.calendar import sample_calendar
from towerline.operators.carry import chunked_scan
from towerline.operators.sequence import sequence_pings
from towerline.operators.tagging import mobility_tags as tag_rows
from towerline.operators.usage import subscriber_traffic, total
from towerline.session import new_work_dir
from towerline.sources.tables import Tables


def station_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.station_hourly_load(Tables(spark, base_dir).pings)


def approx_station_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_station_visitors(Tables(spark, base_dir).pings)


def od_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.od_flows(sequence_pings(Tables(spark, base_dir).pings))


def stay_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.stay_points(Tables(spark, base_dir).pings)


def home_work_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.home_work_stations(Tables(spark, base_dir).pings)


def duplicate_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.duplicate_pings(Tables(spark, base_dir).pings)


def ping_volume_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.ping_volume_outliers(Tables(spark, base_dir).pings)


def radius_of_gyration(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.radius_of_gyration(t.pings, t.cell_positions)


def daily_travel_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.daily_travel_distance(t.pings, t.cell_positions)


def conform_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid profile rows; the invalid ones go to a quarantine table with their rule."""
    profiles = Tables(spark, base_dir).profiles
    quarantine = f"{new_work_dir(spark, 'profiles')}/rejects"
    prof.profile_rejects(profiles).write.parquet(quarantine)
    return prof.conform_profiles(profiles)


def profile_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.profile_conflicts(Tables(spark, base_dir).profiles)


def profile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.profile_summary(Tables(spark, base_dir).profiles)


def tags_by_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    tags = tag_rows(t.pings, t.cell_catalog, t.category_weights, sample_calendar(spark))
    return prof.tags_by_profile(tags, prof.profile_labels(t.profiles))


def subscriber_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per subscriber with mobility tags, a month of web traffic and profile labels, kept as a table.

    Subscribers known from any of the three are included.  Tags and labels that a subscriber lacks are
    null, traffic is 0.
    """
    t = Tables(spark, base_dir)
    tags = tag_rows(t.pings, t.cell_catalog, t.category_weights, sample_calendar(spark)).where(F.col("mdn").isNotNull())
    traffic = subscriber_traffic(t.userflow)
    labels = prof.profile_labels(t.profiles).withColumnRenamed("subscriber_hash", "mdn")
    rows = (tags.join(traffic, "mdn", "full").join(labels, "mdn", "full")
            .na.fill(0, [c for c in traffic.columns if c != "mdn"]).withColumnRenamed("mdn", "subscriber"))
    target = new_work_dir(spark, "subscriber_features")
    rows.write.parquet(target)
    return spark.read.parquet(target)


def usage_by_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return prof.usage_by_profile(t.userflow, prof.profile_labels(t.profiles))


def cohort_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each cohort id: how often it is listed, its usage and ping rows, and a profile."""
    t = Tables(spark, base_dir)
    ids = (t.cohort.where(F.col("dev_no").isNotNull())
           .groupBy("dev_no").agg(F.count(F.lit(1)).alias("listed")))
    keys = bounded_broadcast(ids.select("dev_no"), MAX_BROADCAST_IDS)

    def rows_of(table: DataFrame, column: str, name: str) -> DataFrame:
        return (table.join(keys, table[column] == keys["dev_no"], "left_semi")
                .groupBy(F.col(column).alias("dev_no")).agg(F.count(F.lit(1)).alias(name)))

    profiled = (t.profiles.join(keys, F.col("subscriber_hash") == keys["dev_no"], "left_semi")
                .select(F.col("subscriber_hash").alias("dev_no")).distinct()
                .withColumn("profiled", F.lit(True)))
    return (ids.join(rows_of(t.userflow, "mdn", "usage_rows"), "dev_no", "left")
            .join(rows_of(t.pings, SUBSCRIBER, "ping_rows"), "dev_no", "left")
            .join(profiled, "dev_no", "left")
            .select("dev_no", "listed",
                    F.coalesce("usage_rows", F.lit(0)).alias("usage_rows"),
                    F.coalesce("ping_rows", F.lit(0)).alias("ping_rows"),
                    F.coalesce("profiled", F.lit(False)).alias("profiled")))


def traffic_by_place_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage totals per place category of the subscriber's last ping before each record.

    Pings (with their effective category) and usage records are merged into
    one timeline per subscriber; at equal times pings come first.  Records
    with the same subscriber and start are folded before the timeline scan.
    """
    t = Tables(spark, base_dir)
    # Only the last ping of each second can be the one a record sees, so the
    # pings are folded to one row per subscriber and second first.
    pings = (sequence_pings(t.pings, t.cell_catalog, t.category_weights)
             .groupBy(SUBSCRIBER, "start_time")
             .agg(F.max_by("bs_cat_seq", "ping_order").alias("_cat"),
                  F.max("ping_order").alias("_seq"))
             .select(F.col(SUBSCRIBER).alias("_sub"), F.col("start_time").alias("_t"),
                     F.lit(0).alias("_kind"), "_seq", "_cat",
                     F.lit(None).cast("long").alias("records"),
                     F.lit(None).cast("long").alias("download_bytes"),
                     F.lit(None).cast("long").alias("upload_bytes")))
    records = (t.userflow.withColumn("_t", parse_wall_time("starttime"))
               .where(F.col("mdn").isNotNull() & F.col("_t").isNotNull())
               .groupBy(F.col("mdn").alias("_sub"), "_t")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.sum("download_bytes").alias("download_bytes"),
                    F.sum("upload_bytes").alias("upload_bytes"))
               .select("_sub", "_t", F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("_seq"),
                       F.lit(None).cast("int").alias("_cat"),
                       "records", "download_bytes", "upload_bytes"))
    timeline = pings.unionByName(records).withColumn("_day_no", F.unix_date(F.to_date("_t")))
    scanned = chunked_scan(timeline, "_sub", "_day_no", F.struct("_t", "_kind", "_seq"),
                           carries={"bs_cat_seq": F.col("_cat")})
    attributed = scanned.where(F.col("_kind") == 1)
    return (attributed.groupBy("bs_cat_seq")
            .agg(F.sum("records").alias("records"),
                 F.count_distinct("_sub").alias("subscribers"),
                 total("download_bytes").alias("download_bytes"),
                 total("upload_bytes").alias("upload_bytes")))


def profile_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows that fail validation, with the first rule each one breaks."""
    return prof.profile_rejects(Tables(spark, base_dir).profiles)


def category_flow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily moves between place categories: the category-level view of station flows."""
    t = Tables(spark, base_dir)
    return ops.category_flow_matrix(sequence_pings(t.pings, t.cell_catalog, t.category_weights))


def commute_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The region's commuting matrix: subscribers by home and work station."""
    t = Tables(spark, base_dir)
    return ops.commute_flows(t.pings, t.cell_positions)


def site_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which gender and age groups each site attracts more or less than web users overall."""
    t = Tables(spark, base_dir)
    return prof.site_audience(t.userflow, prof.profile_labels(t.profiles))
