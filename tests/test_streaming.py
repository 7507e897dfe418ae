"""Streams fed in several files, stopped and restarted, end where the batch jobs do."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from towerline import SUBSCRIBER
from towerline.operators.calendar import sample_calendar
from towerline.operators.sequence import ping_steps
from towerline.operators.tagging import daily_moves_from_steps
from towerline.operators.usage import cohort_usage
from towerline.streaming import jobs
from tests.oracle import normalized

PING_SCHEMA = (f"{SUBSCRIBER} string, start_time timestamp_ntz, base_station string, "
               "sector string, power_flag string, datelabel string, loadstamp string")


def _t(day, h, m=0, s=0):
    return dt.datetime(2016, 7, day, h, m, s)


# Made-up pings: repeats, a late row, a midnight ping, ties, nulls, out-of-order days.
PINGS = [
    ("a", _t(26, 6), "S1", "1", "0", "20160726", "01"),
    ("a", _t(26, 8), "S2", "1", "0", "20160726", "01"),
    ("a", _t(26, 8), "S2", "1", "0", "20160726", "01"),
    ("a", _t(26, 18), "S1", "2", "0", "20160726", "02"),
    ("b", _t(26, 0, 0, 0), "S1", "1", "0", "20160726", "01"),
    ("b", _t(26, 7), "S3", "1", "0", "20160726", "01"),
    ("b", _t(26, 9), "S1", "1", "0", "20160726", "01"),
    ("a", _t(28, 9), "S3", "1", "0", "20160728", "01"),
    ("a", _t(28, 9), "S1", "1", "0", "20160728", "01"),
    ("c", _t(27, 10), "S2", None, "0", "20160729", "05"),
    ("c", _t(24, 10), "S2", "1", "0", "20160727", "05"),
    (None, _t(26, 10), "S2", "1", "0", "20160726", "01"),
    ("d", None, "S2", "1", "0", "20160726", "01"),
    ("a", _t(26, 12), "S3", "3", "0", "20160726", "03"),
    ("b", _t(26, 8), "S1", "1", "0", "20160726", "01"),
]


def _write_parts(spark, folder, rows, parts, start=0):
    for i in range(parts):
        chunk = rows[i::parts]
        df = spark.createDataFrame(chunk, PING_SCHEMA).coalesce(1)
        tmp = tempfile.mkdtemp(prefix="towerline-part-")
        df.write.mode("overwrite").parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, name), os.path.join(folder, f"pings.parquet.{start + i}"))


@pytest.fixture
def ping_folder(spark):
    folder = tempfile.mkdtemp(prefix="towerline-stream-test-")
    _write_parts(spark, folder, PINGS[:8], 3)
    return folder


def _stream(spark, folder):
    schema = spark.createDataFrame([], PING_SCHEMA).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", "pings.parquet.*")
            .option("maxFilesPerTrigger", 1).parquet(folder))


def _run_twice(spark, folder, start):
    """Run until drained, add the rest of the pings, then restart from the checkpoint."""
    start(_stream(spark, folder)).awaitTermination()
    _write_parts(spark, folder, PINGS[8:], 2, start=10)
    start(_stream(spark, folder)).awaitTermination()


def test_dedupe_restart(spark, ping_folder):
    work = tempfile.mkdtemp(prefix="towerline-dedupe-")
    _run_twice(spark, ping_folder, lambda s: jobs.start_ping_dedupe(s, f"{work}/t", f"{work}/c"))
    got = spark.read.schema(spark.createDataFrame([], PING_SCHEMA).schema).parquet(f"{work}/t")
    assert Counter(map(tuple, got.collect())) == Counter(set(PINGS))


def test_daily_moves_restart(spark, ping_folder):
    work = tempfile.mkdtemp(prefix="towerline-moves-")
    cal = sample_calendar(spark)
    _run_twice(spark, ping_folder,
               lambda s: jobs.start_daily_moves(s, cal, f"{work}/t", f"{work}/c"))
    got = jobs.read_daily_moves(spark, f"{work}/t")
    pings = spark.createDataFrame(PINGS, PING_SCHEMA)
    want = daily_moves_from_steps(ping_steps(pings, cal))
    assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())


def test_station_counts_restart(spark, ping_folder):
    work = tempfile.mkdtemp(prefix="towerline-counts-")
    _run_twice(spark, ping_folder, lambda s: jobs.start_station_counts(s, f"{work}/t", f"{work}/c"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.read_station_counts(spark, f"{work}/t").collect()}
    want, late = {}, 0
    for sub, ts, station, _, _, label, _ in PINGS:
        if ts is None or station is None:
            continue
        label_day = dt.datetime.strptime(label, "%Y%m%d").date()
        if (label_day - ts.date()).days > 1:
            late += 1
            continue
        pings, subs = want.get((station, ts.date()), (0, set()))
        want[(station, ts.date())] = (pings + 1, subs | ({sub} if sub else set()))
    assert got == {k: (p, len(s)) for k, (p, s) in want.items()}
    assert late == 2 and jobs.dropped_late_pings(spark, f"{work}/t") == late


def test_cohort_usage_stream(spark, small_dir):
    work = tempfile.mkdtemp(prefix="towerline-usage-")
    usage = spark.read.parquet(f"{small_dir}/userflow.parquet")
    cohort = spark.read.parquet(f"{small_dir}/cohort.parquet")
    folder = tempfile.mkdtemp(prefix="towerline-usage-in-")
    for i, part in enumerate(usage.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(f"{folder}/p{i}")
        name = [f for f in os.listdir(f"{folder}/p{i}") if f.endswith(".parquet")][0]
        os.replace(f"{folder}/p{i}/{name}", f"{folder}/userflow.parquet.{i}")
    stream = (spark.readStream.schema(usage.schema).option("pathGlobFilter", "userflow.parquet.*")
              .option("maxFilesPerTrigger", 1).parquet(folder))
    jobs.start_cohort_usage(stream, cohort, f"{work}/t", f"{work}/c").awaitTermination()
    want = cohort_usage(usage, cohort)
    got = jobs.read_cohort_usage(spark, f"{work}/t", want.schema).select(*want.columns)
    assert normalized(got.collect()) == normalized(want.collect())


def test_feed_ingest_stream(spark):
    folder = tempfile.mkdtemp(prefix="towerline-watch-")
    work = tempfile.mkdtemp(prefix="towerline-ingest-")
    # Made-up usage dumps: one clean, one with a short row and a quoted line break.
    bodies = {
        "a.tsv": "m1\t2016-07-01 00:00:00\t2016-07-01 00:05:00\tu\tt\th\ts\t1\t2\n",
        "b.tsv": 'm2\tx\ty\t"u\nv"\tt\th\ts\t3\t\nshort\trow\n',
    }

    def start():
        stream = jobs.stream_feed(spark, "usage", folder, max_files_per_trigger=1)
        return jobs.start_feed_ingest(stream, "usage", f"{work}/t", f"{work}/r", f"{work}/c")

    for name in ("a.tsv", "b.tsv"):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(bodies[name])
        start().awaitTermination()
    start().awaitTermination()
    rows = sorted(tuple(r) for r in jobs.read_ingested(spark, "usage", f"{work}/t").collect())
    assert rows == [("m1", "2016-07-01 00:00:00", "2016-07-01 00:05:00", "u", "t", "h", "s", 1, 2),
                    ("m2", "x", "y", "u\nv", "t", "h", "s", 3, None)]
    rejects = [tuple(r)[:5] for r in spark.read.parquet(f"{work}/r").collect()]
    assert rejects == [("usage", "b.tsv", 2, "field_count", 2)]
