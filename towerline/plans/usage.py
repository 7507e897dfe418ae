"""Usage jobs: cohort extraction per partition and traffic reports."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.operators import reach
from towerline.operators import usage as ops
from towerline.operators.calendar import date_spine
from towerline.session import new_work_dir
from towerline.sources import manifest as mf
from towerline.sources import sinks
from towerline.sources.tables import Tables

# Accuracy of approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# The regular loads of a day; later ones bring late rows only.
LOAD_SLOTS = ("01", "02", "03", "04")
# The last load day of the first part in which site reach is taken in.
REACH_LOADS_UNTIL = "20160715"


def usage_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.usage_rollup(Tables(spark, base_dir).userflow)


def cohort_join(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.join_cohort(t.userflow, t.cohort).select(*ops.USAGE_COLUMNS)


def partition_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return mf.parse_manifest(Tables(spark, base_dir).manifest_lines)


def partition_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage rows of exactly the partitions the manifest lists."""
    t = Tables(spark, base_dir)
    pairs = mf.listed_pairs(mf.parse_manifest(t.manifest_lines))
    return mf.select_partitions(t.userflow, pairs)


@dataclass
class ExtractionRun:
    """What one extraction wrote: the target, and its parsed manifest.

    ``manifest`` holds every manifest line with its pair and the ``valid`` and
    ``repeated`` flags; the rejected lines are its rows with ``valid`` false.
    """

    target: str
    manifest: str


def extract_usage(spark: SparkSession, usage: DataFrame, cohort: DataFrame,
                  manifest_lines: DataFrame, target: str) -> ExtractionRun:
    """Sum the cohort's usage for every listed partition into ``target``.

    The target is partitioned by datelabel and loadstamp; only the listed
    partitions are replaced, all at once, so a rerun leaves it unchanged and
    other partitions are never touched.  ``read_extracted`` reads it.  The parsed manifest, rejected lines
    included, is kept beside the target for each run.
    """
    parsed = mf.parse_manifest(manifest_lines).join(manifest_lines.select("line_no", "line"),
                                                    "line_no")
    manifest_path = f"{target}_manifest/run={uuid.uuid4().hex[:12]}"
    parsed.write.parquet(manifest_path)
    pairs = mf.listed_pairs(spark.read.parquet(manifest_path))
    scanned = mf.select_partitions(usage, pairs)
    result = ops.cohort_usage(scanned, cohort)
    sinks.replace_partitions(result, target, mf.PARTITION_COLUMNS, pairs)
    return ExtractionRun(target, manifest_path)


def read_extracted(spark: SparkSession, target: str) -> DataFrame:
    """The cohort usage that extractions have left in ``target``."""
    return sinks.read_partitions(spark, target, ops.COHORT_USAGE, mf.PARTITION_COLUMNS)


def extract_cohort_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the extraction into a fresh table and read the result back."""
    t = Tables(spark, base_dir)
    target = f"{new_work_dir(spark, 'cohort_usage')}/usage"
    run = extract_usage(spark, t.userflow, t.cohort, t.manifest_lines, target)
    return read_extracted(spark, run.target)


def subscriber_daily_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.subscriber_daily_traffic(Tables(spark, base_dir).userflow)


def site_traffic_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.site_traffic_daily(Tables(spark, base_dir).userflow)


def top_sites_per_subscriber(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.top_sites_per_subscriber(Tables(spark, base_dir).userflow)


def usage_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.usage_sessions(Tables(spark, base_dir).userflow)


def usage_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct usage records, written with the same partitioning and read back."""
    target = f"{new_work_dir(spark, 'usage_dedupe')}/usage"
    deduped = ops.usage_dedupe(Tables(spark, base_dir).userflow)
    sinks.append(deduped, target, mf.PARTITION_COLUMNS)
    return spark.read.schema(deduped.schema).parquet(target).select(*deduped.columns)


def write_clean_usage(spark: SparkSession, usage: DataFrame, table: str, path: str) -> None:
    """Write the clean usage as the catalog table ``table``, partitioned by day, with its files under ``path``.

    Rows set aside are kept in ``<path>/set_aside``, and how many there were of each kind in ``<path>/report``.
    Running again with the same usage leaves the table as it is.
    """
    clean, aside = ops.clean_usage(usage)
    (sinks.by_partition(clean, ("day",)).write.mode("overwrite").partitionBy("day")
     .option("path", f"{path}/table").saveAsTable(table))
    aside.write.mode("overwrite").parquet(f"{path}/set_aside")
    rows, kept = usage.count(), spark.table(table).count()
    left = spark.read.schema(aside.schema).parquet(f"{path}/set_aside").count()
    spark.createDataFrame([(rows, kept, rows - kept - left, left)], "rows bigint, kept bigint, repeats bigint, set_aside bigint") \
        .write.mode("overwrite").parquet(f"{path}/report")


def clean_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usage with typed times and tidy hosts, without repeats, each record under the day it happened."""
    path = new_work_dir(spark, "clean_usage")
    table = f"default.clean_usage_{uuid.uuid4().hex[:12]}"
    usage = Tables(spark, base_dir).userflow
    write_clean_usage(spark, usage, table, path)
    return spark.table(table).select(*ops.clean_usage(usage)[0].columns)


def late_usage_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.late_usage_rows(Tables(spark, base_dir).userflow)


def usage_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.usage_quality_report(Tables(spark, base_dir).userflow)


def hourly_url_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.hourly_url_type_mix(Tables(spark, base_dir).userflow)


def approx_site_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct subscribers per site, beside exact record counts."""
    usage = Tables(spark, base_dir).userflow
    return (usage.where(F.col("site").isNotNull() & F.col("mdn").isNotNull())
            .groupBy("site")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("mdn", DISTINCT_RSD).cast("double").alias("subscribers_est")))


def rolling_site_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers each site reached in the seven days up to each day; taken in one half of the month at a time."""
    usage = Tables(spark, base_dir).userflow
    base = f"{new_work_dir(spark, 'site_reach')}/days"
    late = F.coalesce(F.col("datelabel") > REACH_LOADS_UNTIL, F.lit(False))
    for load, rows in (("first", usage.where(~late)), ("second", usage.where(late))):
        reach.add_load(rows, base, load)
    return reach.rolling_reach(spark, base)


def approx_partition_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct subscribers per load partition, beside exact row counts."""
    usage = Tables(spark, base_dir).userflow
    return (usage.groupBy("datelabel", "loadstamp")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("mdn", DISTINCT_RSD).cast("double").alias("subscribers_est")))


def approx_bytes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of downloaded bytes per URL type."""
    usage = Tables(spark, base_dir).userflow
    q = F.percentile_approx("download_bytes", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (usage.where(F.col("url_type").isNotNull() & F.col("download_bytes").isNotNull())
            .groupBy("url_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("url_type", "n", *[F.col("_q")[i].alias(name)
                                       for i, name in enumerate(["p50", "p95", "p99"])]))


def manifest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest lines that name no partition, with their text, for the operator to fix."""
    return mf.rejected_lines(Tables(spark, base_dir).manifest_lines)


def load_gaps(spark: SparkSession, base_dir: str, first_day: str = "20160701", last_day: str = "20160731") -> DataFrame:
    """Usage and ping rows of every day and load slot, so that missing loads show before an extraction."""
    t = Tables(spark, base_dir)
    slots = date_spine(spark, first_day, last_day).select(
        F.col("day_label").alias("datelabel"), F.explode(F.array(*map(F.lit, LOAD_SLOTS))).alias("loadstamp"))

    def rows_of(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(*mf.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias(name))

    counted = (slots.join(rows_of(t.userflow, "usage_rows"), list(mf.PARTITION_COLUMNS), "left")
               .join(rows_of(t.pings, "ping_rows"), list(mf.PARTITION_COLUMNS), "left")
               .na.fill(0, ["usage_rows", "ping_rows"]))
    return counted.withColumn("gap", (F.col("usage_rows") == 0) | (F.col("ping_rows") == 0))
