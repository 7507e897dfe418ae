"""Properties of the tagging results that hold whatever the input order or layout."""

from pyspark.sql import functions as F

from towerline.operators.calendar import sample_calendar
from towerline.operators.tagging import TaggingSteps, mobility_tags
from towerline.sources.tables import Tables
from tests.oracle import normalized


def test_order_and_partitioning_do_not_matter(spark, small_dir):
    t = Tables(spark, small_dir)
    cal = sample_calendar(spark)
    base = TaggingSteps(t.pings, t.cell_catalog, t.category_weights, cal).tags()
    shuffled = t.pings.repartition(7).orderBy(F.rand(seed=3))
    other = TaggingSteps(shuffled, t.cell_catalog, t.category_weights, cal).tags()
    assert normalized(base.collect()) == normalized(other.collect())


def test_daily_bounds(spark, small_dir):
    t = Tables(spark, small_dir)
    steps = TaggingSteps(t.pings, t.cell_catalog, t.category_weights, sample_calendar(spark))
    moves = steps.daily_moves
    assert moves.where(F.col("leave_sec") > F.col("return_sec")).count() == 0
    per_day = steps.daily_dwell.groupBy("prod_inst_num_first_enc", "day").agg(
        F.sum("time_sum").alias("s"))
    assert per_day.where((F.col("s") < 0) | (F.col("s") >= 86400)).count() == 0
    tags = steps.tags()
    ids = [r["mdn"] for r in tags.select("mdn").collect()]
    assert len(ids) == len(set(ids))
    assert tags.where(F.col("wday_out_time") > F.col("wday_in_time")).count() == 0


def test_rollup_keeps_byte_totals(spark, small_dir):
    from towerline.operators.usage import usage_rollup
    usage = Tables(spark, small_dir).userflow
    before = usage.agg(F.sum("download_bytes"), F.sum("upload_bytes"), F.count(F.lit(1))).first()
    after = usage_rollup(usage).agg(F.sum("download_bytes"), F.sum("upload_bytes"),
                                    F.sum("records")).first()
    assert tuple(before) == tuple(after)


def test_tagging_shuffles_pings_once_and_stores_none(spark, small_dir):
    t = Tables(spark, small_dir)
    tags = mobility_tags(t.pings, t.cell_catalog, t.category_weights, sample_calendar(spark))
    tags.collect()
    # One line per operator; after the run the plan also lists the one it started from.
    plan = tags._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    scans = [line for line in plan if "FileScan" in line and "base_station" in line]
    shuffles = [line for line in plan if "Exchange hashpartitioning(prod_inst_num_first_enc" in line]
    assert len(scans) == 1
    # The pings by subscriber and hour, then one row per hour by subscriber.
    assert ["_chunk" in line for line in shuffles] == [False, True]
    # The calendar is the only table that does not come from a file.
    assert sum("ExistingRDD" in line for line in plan) == 1
