"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerline.session import new_work_dir
from towerline.sources.tables import read_table

# The characters that separate words.
SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of one data folder."""
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared work folder and read it back.

    Lost executors then cost one task, not the chain of stages before it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_start(rows: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over all rows before each, as column ``name``.

    The rows are dealt out by ranges of ``order`` and stored with their range's
    number.  Each range then sums its own rows, and one total per range is all
    that has to be brought together.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    totals = ranges.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    before = F.coalesce(F.sum("_sum").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.coalesce(F.sum(amount).over(
        Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (ranges.withColumn("_inside", inside)
            .join(F.broadcast(totals.select("_range", before.alias("_before"))), "_range")
            .withColumn(name, (F.col("_inside") + F.col("_before")).cast("long"))
            .drop("_range", "_inside", "_before"))
