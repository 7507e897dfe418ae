"""Streaming jobs over the data folders end with their SQL results."""

import datetime as dt

import pytest

from towerline import SUBSCRIBER
from towerline.plans import streams, streams_sql
from tests.oracle import assert_same

CASES = [
    ("streaming_cohort_usage", streams_sql.STREAMING_COHORT_USAGE_SQL),
    ("streaming_station_counts", streams_sql.STREAMING_STATION_COUNTS_SQL),
    ("streaming_ping_dedupe", streams_sql.STREAMING_PING_DEDUPE_SQL),
    ("streaming_daily_moves", streams_sql.STREAMING_DAILY_MOVES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, statement):
    base = f"{data_root}/{folder}"
    assert_same(getattr(streams, name)(spark, base), statement, base)


@pytest.fixture(scope="module")
def folders_of_files(spark, tmp_path_factory):
    """Made-up tables, each a folder of several files."""
    base = str(tmp_path_factory.mktemp("tables"))
    pings = [(f"s{i % 7}", dt.datetime(2016, 7, 25 + i % 4, i % 24, i % 60), f"B{i % 5}", str(i % 3), "0", "20160728", "01")
             for i in range(90)]
    usage = [(f"s{i % 7}", "2016-07-25 03:20:00", "2016-07-25 03:25:00", f"http://h{i % 2}.example/", "web", f"h{i % 2}.example",
              "example", i, 2 * i, "20160725", f"0{i % 3}") for i in range(60)]
    for name, rows, columns in (
            ("pings", pings, f"{SUBSCRIBER} string, start_time timestamp_ntz, base_station string, sector string, "
                             "power_flag string, datelabel string, loadstamp string"),
            ("userflow", usage, "mdn string, starttime string, endtime string, destinationurl string, url_type string, host string, "
                                "site string, download_bytes long, upload_bytes long, datelabel string, loadstamp string"),
            ("cohort", [("s1",), ("s2",)], "dev_no string")):
        spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_tables_of_several_files(spark, folders_of_files, name, statement):
    assert assert_same(getattr(streams, name)(spark, folders_of_files), statement, folders_of_files) > 0
