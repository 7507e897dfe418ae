"""Job guarantees: reruns and restarts leave tables as they should be."""

import tempfile

import pytest
from pyspark.sql import functions as F

from towerline.operators.calendar import sample_calendar
from towerline.plans import tagging, usage
from towerline.sources import sinks
from towerline.sources.tables import Tables
from tests.oracle import normalized


def test_tagging_restart_appends_only_missing(spark, small_dir):
    t = Tables(spark, small_dir)
    target = tempfile.mkdtemp(prefix="towerline-tags-") + "/tags"
    cal = sample_calendar(spark)
    # A first run that stopped after some subscribers were written.
    early = t.pings.where(F.col("datelabel") <= "20160710")
    partial = tagging.tag_population(spark, early, t.cell_catalog, t.category_weights, cal, target)
    first_rows = spark.read.parquet(target).count()
    run = tagging.tag_population(spark, t.pings, t.cell_catalog, t.category_weights, cal, target)
    table = spark.read.parquet(run.tags_path)
    ids = [r["mdn"] for r in table.select("mdn").collect()]
    assert len(ids) == len(set(ids)) == t.pings.select("prod_inst_num_first_enc").distinct().count()
    assert first_rows < len(ids)
    assert run.null_time_pings == t.pings.where(F.col("start_time").isNull()).count()
    assert partial.null_time_pings <= run.null_time_pings
    again = tagging.tag_population(spark, t.pings, t.cell_catalog, t.category_weights, cal, target)
    assert spark.read.parquet(again.tags_path).count() == len(ids)


def test_merge_repeated_changes_nothing(spark, small_dir):
    first = normalized(tagging.merge_mobility_tags(spark, small_dir).collect())
    t = Tables(spark, small_dir)
    base = tempfile.mkdtemp(prefix="towerline-merge-") + "/tags"
    tags = tagging.tag_ops.mobility_tags(t.pings, t.cell_catalog, t.category_weights,
                                         sample_calendar(spark))
    sinks.write_version(spark, tags, base)
    sinks.upsert(spark, tags, base, "mdn")
    assert normalized(sinks.read_current(spark, base).collect()) == first


def test_extraction_rerun_and_other_partitions(spark, small_dir):
    t = Tables(spark, small_dir)
    target = tempfile.mkdtemp(prefix="towerline-extract-") + "/usage"
    # A partition the manifest does not list, written earlier; it must survive.
    other = (usage.ops.cohort_usage(t.userflow, t.cohort)
             .where((F.col("datelabel") == "20160701") & (F.col("loadstamp") == "01")))
    sinks.replace_partitions(other, target, ("datelabel", "loadstamp"))
    run = usage.extract_usage(spark, t.userflow, t.cohort, t.manifest_lines, target)
    first = normalized(usage.read_extracted(spark, target).collect())
    usage.extract_usage(spark, t.userflow, t.cohort, t.manifest_lines, target)
    assert normalized(usage.read_extracted(spark, target).collect()) == first
    kept = usage.read_extracted(spark, target).where("datelabel = '20160701' and loadstamp = '01'")
    assert normalized(kept.collect()) == normalized(other.select(*kept.columns).collect())
    rejected = spark.read.parquet(run.manifest).where(~F.col("valid"))
    assert rejected.count() > 0 and "line" in rejected.columns


def test_write_after_a_half_written_version(spark):
    base = tempfile.mkdtemp(prefix="towerline-versions-") + "/t"
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    sinks.write_version(spark, rows, base)
    rows.write.parquet(f"{base}/data/stopped")      # written but never published
    assert sinks.upsert(spark, spark.createDataFrame([(2, "b")], rows.schema), base, "k") == 2
    assert sorted(map(tuple, sinks.read_current(spark, base).collect())) == [(1, "a"), (2, "b")]


def test_partitions_are_replaced_at_once(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="towerline-partitions-") + "/t"
    # Values that a folder name cannot hold as they are, a number-like one and a missing one.
    days = ["a b", "c/d=%20", "01", None, "e"]
    rows = spark.createDataFrame([(n, d, "01") for n, d in enumerate(days)], "n int, datelabel string, loadstamp string")
    keys = ("datelabel", "loadstamp")

    def held():
        return sorted((r.n, r.datelabel, r.loadstamp) for r in sinks.read_partitions(spark, target, rows.schema, keys).collect())

    assert held() == []
    sinks.replace_partitions(rows, target, keys)
    before = held()
    assert before == [(n, d, "01") for n, d in enumerate(days)]
    listed = rows.where("datelabel in ('a b', 'c/d=%20')").select(*keys)
    changed = rows.where("datelabel = 'a b' or datelabel is null").withColumn("n", F.col("n") + 10)
    # A run that stops before it publishes changes nothing.
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "reduce", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sinks.replace_partitions(changed, target, keys, listed)
    assert held() == before
    sinks.replace_partitions(changed, target, keys, listed)
    assert held() == [(2, "01", "01"), (4, "e", "01"), (10, "a b", "01"), (13, None, "01")]
    sinks.replace_partitions(rows.where("false"), target, keys, listed)
    assert held() == [(2, "01", "01"), (4, "e", "01"), (13, None, "01")]


def test_unreadable_table_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="towerline-unreadable-")
    assert sinks.try_read(spark, folder + "/none") is None
    with open(folder + "/part-0.parquet", "w", encoding="utf-8") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        sinks.try_read(spark, folder)
