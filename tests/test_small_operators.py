"""Small operators: date spine, manifest text, schema conforming, sinks."""

import datetime as dt
import os
import tempfile

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from towerline.operators.calendar import date_spine
from towerline.sources import sinks
from towerline.sources.manifest import PARTITION_COLUMNS, parse_manifest, read_manifest_text, select_partitions


def test_date_spine(spark):
    rows = date_spine(spark, "20160228", "20160302").collect()
    assert [r["day_label"] for r in rows] == ["20160228", "20160229", "20160301", "20160302"]
    assert rows[0]["day"] == dt.date(2016, 2, 28)
    assert date_spine(spark, "20160302", "20160228").count() == 0
    assert date_spine(spark, "20160302", "20160302").count() == 1


def test_manifest_text(spark):
    folder = tempfile.mkdtemp(prefix="towerline-manifest-")
    with open(os.path.join(folder, "part_sel.txt"), "w") as f:
        f.write("datelabel=20160726/loadstamp=01\n\n  dl=20160727/ls=02 \nbad\n"
                "datelabel=20160726/loadstamp=01\nx=1/y=")
    parsed = {r["line_no"]: r for r in parse_manifest(read_manifest_text(spark, folder)).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 5, 6]
    assert (parsed[1]["datelabel"], parsed[1]["loadstamp"], parsed[1]["valid"]) == ("20160726", "01", True)
    assert parsed[2]["valid"] is False and parsed[4]["valid"] is False and parsed[6]["valid"] is False
    assert (parsed[3]["datelabel"], parsed[3]["loadstamp"]) == ("20160727", "02")
    assert parsed[5]["repeated"] is True and parsed[1]["repeated"] is False


def test_conform(spark):
    target = StructType([StructField("a", LongType()), StructField("b", StringType()),
                         StructField("c", IntegerType())])
    df = spark.createDataFrame([("1", "x", "extra"), ("oops", None, "y")], "a string, b string, d string")
    rows, rejects = sinks.conform(df, target)
    assert [tuple(r) for r in rows.collect()] == [(1, "x", None)]
    assert [tuple(r) for r in rejects.collect()] == [("oops", None, "y", ["a"])]


def test_long_manifest_prunes_and_keeps_pairs(spark):
    target = tempfile.mkdtemp(prefix="towerline-pairs-") + "/t"
    rows = spark.range(4000).selectExpr("id", "cast(id % 40 as string) datelabel", "cast(id % 50 as string) loadstamp")
    sinks.append(rows, target, PARTITION_COLUMNS)
    # All 200 partitions that occur, each in one file.
    assert spark.read.parquet(target).select("_metadata.file_path").distinct().count() == 200
    table = spark.read.schema(rows.schema).parquet(target)
    pairs = spark.range(2000).selectExpr("cast(id % 20 as string) datelabel", "cast(id div 20 as string) loadstamp").where("loadstamp != '7'")
    found = select_partitions(table, pairs)
    assert sorted(r.id for r in found.collect()) == [i for i in range(4000) if i % 40 < 20 and i % 50 != 7]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "datelabel" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert select_partitions(table, pairs.limit(0)).count() == 0


def test_upsert_and_append_missing(spark):
    base = tempfile.mkdtemp(prefix="towerline-upsert-") + "/t"
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    sinks.write_version(spark, first, base)
    sinks.upsert(spark, spark.createDataFrame([("b", 20), ("c", 30), (None, 4)], "k string, v int"),
                 base, "k")
    got = {tuple(r) for r in sinks.read_current(spark, base).collect()}
    assert got == {("a", 1), ("b", 20), ("c", 30), (None, 4)}
    target = tempfile.mkdtemp(prefix="towerline-append-") + "/t"
    sinks.append_missing(spark, first, target, "k")
    sinks.append_missing(spark, first, target, "k")
    assert spark.read.parquet(target).count() == 3


def test_rank_of_an_empty_graph(spark):
    from towerline.operators.graph import pagerank
    assert pagerank(spark, spark.createDataFrame([], "src string, dst string, weight double")).count() == 0
