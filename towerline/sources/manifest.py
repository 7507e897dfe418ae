"""Partition manifests: lines such as ``datelabel=20160726/loadstamp=01``.

Values are taken by position, whatever the key names say.  The manifest is a
short list, so its days and load stamps are turned into literal predicates that reach
the Parquet scan (partition pruning for a partitioned table, row-group
skipping otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline.operators.broadcast import bounded_broadcast

PARTITION_COLUMNS = ("datelabel", "loadstamp")


def _after_first_equals(segment: Column) -> Column:
    return F.regexp_extract(segment, r"(?s)^[^=]*=(.*)$", 1)


def parse_manifest(lines: DataFrame) -> DataFrame:
    """One row per manifest line: ``line_no, datelabel, loadstamp, valid, repeated``.

    A line is valid when, trimmed, it has exactly two ``/`` segments, each
    with an ``=`` and a non-empty value after the first ``=``.  ``repeated``
    marks a valid pair already listed on an earlier line.
    """
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    segments = F.split(trimmed, "/", -1)
    first, second = F.get(segments, 0), F.get(segments, 1)
    valid = ((F.size(segments) == 2)
             & F.coalesce(first.contains("=") & second.contains("=")
                          & (_after_first_equals(first) != "")
                          & (_after_first_equals(second) != ""), F.lit(False)))
    parsed = lines.select(
        F.col("line_no"),
        F.when(valid, _after_first_equals(first)).alias("datelabel"),
        F.when(valid, _after_first_equals(second)).alias("loadstamp"),
        valid.alias("valid"))
    earlier = Window.partitionBy("valid", "datelabel", "loadstamp").orderBy("line_no")
    return parsed.withColumn(
        "repeated", F.col("valid") & (F.row_number().over(earlier) > 1))


def listed_pairs(manifest: DataFrame) -> DataFrame:
    """The distinct valid (datelabel, loadstamp) pairs of a parsed manifest."""
    return manifest.where("valid").select(*PARTITION_COLUMNS).distinct()


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Manifest lines that name no partition, with their text."""
    parsed = parse_manifest(lines)
    return (parsed.where(~F.col("valid"))
            .join(lines.select("line_no", "line"), "line_no")
            .select("line_no", "line"))


def select_partitions(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of ``table`` whose (datelabel, loadstamp) is one of ``pairs``, as a pair.

    The listed days and load stamps become literal predicates, which Spark pushes
    into the scan; a semi-join then keeps the listed pairs among them.
    """
    listed = pairs.agg(*[F.collect_set(c).alias(c) for c in PARTITION_COLUMNS]).first()
    for name in PARTITION_COLUMNS:
        table = table.where(F.col(name).isin(listed[name]))
    return table.join(bounded_broadcast(pairs), list(PARTITION_COLUMNS), "left_semi").select(*table.columns)


def read_manifest_text(spark, path: str) -> DataFrame:
    """A manifest file as ``line_no, line`` rows, numbered from 1 in file order.

    A manifest is a short list, read as one partition so that the numbering
    follows the file.
    """
    lines = spark.read.option("wholetext", False).text(path).coalesce(1)
    order = Window.orderBy("_pos")
    return (lines.withColumn("_pos", F.monotonically_increasing_id())
            .select(F.row_number().over(order).cast("int").alias("line_no"),
                    F.col("value").alias("line")))
