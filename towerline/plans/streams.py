"""Streaming jobs run over a folder of tables until the data at hand is consumed.

Each function starts its stream with an available-now trigger, waits for it
to drain the table's files, and returns the result table as it then stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerline.operators.calendar import sample_calendar
from towerline.operators.usage import cohort_usage
from towerline.session import new_work_dir
from towerline.sources.tables import Tables, stream_table
from towerline.streaming import jobs


def streaming_cohort_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "stream_cohort_usage")
    query = jobs.start_cohort_usage(stream_table(spark, base_dir, "userflow"), t.cohort,
                                    f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    schema = cohort_usage(t.userflow, t.cohort).schema
    return jobs.read_cohort_usage(spark, f"{work}/table", schema)


def streaming_station_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_station_counts")
    query = jobs.start_station_counts(stream_table(spark, base_dir, "pings"),
                                      f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return jobs.read_station_counts(spark, f"{work}/table")


def streaming_ping_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_ping_dedupe")
    stream = stream_table(spark, base_dir, "pings")
    query = jobs.start_ping_dedupe(stream, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{work}/table")


def streaming_daily_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_daily_moves")
    query = jobs.start_daily_moves(stream_table(spark, base_dir, "pings"), sample_calendar(spark),
                                   f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return jobs.read_daily_moves(spark, f"{work}/table")
