"""Streaming jobs: cohort usage, station counts, ping dedupe, daily moves, feed ingest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from towerline import SUBSCRIBER
from towerline.operators.calendar import with_day_type
from towerline.operators.sequence import sequence_pings
from towerline.operators.tagging import daily_moves_from_steps
from towerline.operators.usage import USAGE_KEYS, cohort_usage
from towerline.sources import feeds
from towerline.sources.sinks import by_partition, try_read

# Pings dated more than this many days before their load day are dropped.
MAX_PING_DELAY_DAYS = 1


def _start(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def _batch_path(target: str, batch_id: int) -> str:
    return f"{target}/batch_id={batch_id}"


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType())])


# Cohort usage ------------------------------------------------------------

def start_cohort_usage(usage_stream: DataFrame, cohort: DataFrame, target: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the cohort's usage sums per partition and group current as records arrive.

    The sums live in the stream's state store (in the checkpoint).  Each
    micro-batch writes the groups it changed, with their new totals, under
    ``batch_id=N`` partitioned by datelabel and loadstamp.
    """
    sums = cohort_usage(usage_stream, cohort)

    def each(batch: DataFrame, batch_id: int) -> None:
        (by_partition(batch, ("datelabel", "loadstamp")).write.mode("overwrite").partitionBy("datelabel", "loadstamp")
         .parquet(_batch_path(target, batch_id)))

    return (sums.writeStream.outputMode("update").foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_cohort_usage(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The cohort usage so far: each group's newest totals."""
    parts = try_read(spark, target, _with_batch(schema))
    if parts is None:
        return spark.createDataFrame([], schema)
    latest = (parts.groupBy("datelabel", "loadstamp", *USAGE_KEYS)
              .agg(F.max_by(F.struct("download_bytes", "upload_bytes"), F.col("batch_id"))
                   .alias("_t")))
    return latest.select("datelabel", "loadstamp", *USAGE_KEYS,
                         F.col("_t.download_bytes").alias("download_bytes"),
                         F.col("_t.upload_bytes").alias("upload_bytes"))


# Station counts ----------------------------------------------------------

def _too_late(max_delay_days: int) -> F.Column:
    label_day = F.when(F.col("datelabel").rlike(r"^\d{8}$"), F.try_to_date("datelabel", "yyyyMMdd"))
    return F.coalesce(F.datediff(label_day, F.to_date("start_time")) > max_delay_days, F.lit(False))


def start_station_counts(ping_stream: DataFrame, target: str, checkpoint: str,
                         trigger: dict | None = None,
                         max_delay_days: int = MAX_PING_DELAY_DAYS) -> StreamingQuery:
    """Running ping counts per station, day and subscriber, late pings kept apart.

    The counts live in the stream's state store (in the checkpoint).  Each
    micro-batch emits the keys it changed with their new totals, written
    under ``batch_id=N``; the reader takes each key's newest total.
    """
    timed = (ping_stream.where(F.col("start_time").isNotNull() & F.col("base_station").isNotNull())
             .withColumn("late", _too_late(max_delay_days))
             .withColumn("day", F.to_date("start_time")))
    counts = timed.groupBy("base_station", "day", SUBSCRIBER, "late").agg(
        F.count(F.lit(1)).alias("pings"))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{target}/updates", batch_id))

    return (counts.writeStream.outputMode("update").foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def _latest_counts(spark: SparkSession, target: str) -> DataFrame:
    updates = spark.read.parquet(f"{target}/updates")
    return (updates.groupBy("base_station", "day", SUBSCRIBER, "late")
            .agg(F.max_by("pings", "batch_id").alias("pings")))


def read_station_counts(spark: SparkSession, target: str) -> DataFrame:
    kept = _latest_counts(spark, target).where(~F.col("late"))
    return (kept.groupBy("base_station", "day")
            .agg(F.sum("pings").cast("long").alias("pings"),
                 F.count(SUBSCRIBER).cast("long").alias("subscribers")))


def dropped_late_pings(spark: SparkSession, target: str) -> int:
    late = _latest_counts(spark, target).where(F.col("late"))
    return late.agg(F.sum("pings")).first()[0] or 0


# Ping dedupe -------------------------------------------------------------

def start_ping_dedupe(ping_stream: DataFrame, target: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct ping to ``target`` once, however far apart its copies arrive.

    The keys seen so far live in the stream's state store; the file sink
    records committed batches, so a restart writes no row twice.
    """
    return (ping_stream.dropDuplicates()
            .writeStream.format("parquet")
            .option("path", target)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


# Daily moves -------------------------------------------------------------

def start_daily_moves(ping_stream: DataFrame, calendar: DataFrame, target: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep daily leave and return times current as pings arrive in any order.

    The pings received so far are kept in ``<target>/pings``, partitioned by
    day.  Each micro-batch adds its pings, then recomputes only the subscriber
    days it touched from those partitions, with the batch rules, and writes
    the new rows for them.
    """
    spark = ping_stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        timed = (batch.where(F.col(SUBSCRIBER).isNotNull() & F.col("start_time").isNotNull())
                 .select(SUBSCRIBER, "start_time", "base_station", "sector")
                 .withColumn("day", F.to_date("start_time")))
        (by_partition(timed, ("day",)).write.mode("overwrite").partitionBy("day")
         .parquet(_batch_path(f"{target}/pings", batch_id)))
        # A batch without a usable ping leaves a folder without files, which has no schema of its own.
        touched = (spark.read.schema(timed.schema).parquet(_batch_path(f"{target}/pings", batch_id))
                   .select(SUBSCRIBER, "day").distinct())
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        history = spark.read.schema(_with_batch(timed.schema)).parquet(f"{target}/pings").where(F.col("day").isin(days))
        affected = history.join(touched, [SUBSCRIBER, "day"], "left_semi")
        steps = with_day_type(sequence_pings(affected.drop("day", "batch_id")), calendar)
        (daily_moves_from_steps(steps).drop("last_day")
         .write.mode("overwrite").parquet(_batch_path(f"{target}/days", batch_id)))
    return _start(ping_stream, each, checkpoint, trigger)


def read_daily_moves(spark: SparkSession, target: str) -> DataFrame:
    """The newest row of each subscriber day, with the subscriber's last day marked."""
    rows = spark.read.parquet(f"{target}/days")
    latest = (rows.groupBy(SUBSCRIBER, "day")
              .agg(F.max_by(F.struct("day_type", "leave_sec", "return_sec", "moves"),
                            F.col("batch_id")).alias("_r"))
              .select(SUBSCRIBER, "day", "_r.*"))
    last = F.col("day") == F.max("day").over(Window.partitionBy(SUBSCRIBER))
    return latest.withColumn("last_day", last)


# Feed ingest -------------------------------------------------------------

def stream_feed(spark: SparkSession, feed: str, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder for dump files of one feed."""
    layout = feeds.FEEDS[feed]
    reader = spark.readStream.schema(feeds.raw_schema(layout)).options(**feeds.csv_options(layout))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.csv(folder)
    return files if "file_name" in files.columns else files.withColumn("file_name", feeds.source_file())


def start_feed_ingest(feed_stream: DataFrame, feed: str, target: str, rejects: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load each arriving file once: typed rows to ``target``, the rest to ``rejects``."""
    layout = feeds.FEEDS[feed]

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = feeds.classify_records(batch, layout)
        (feeds.loaded_records(classified, layout).select(*layout.columns)
         .write.mode("overwrite").parquet(_batch_path(target, batch_id)))
        (feeds.rejected_records(classified, layout)
         .write.mode("overwrite").parquet(_batch_path(rejects, batch_id)))
    return _start(feed_stream, each, checkpoint, trigger)


def read_ingested(spark: SparkSession, feed: str, target: str) -> DataFrame:
    layout = feeds.FEEDS[feed]
    table = try_read(spark, target, _with_batch(layout.schema))
    if table is None:
        return spark.createDataFrame([], layout.schema)
    return table.select(*layout.columns)
