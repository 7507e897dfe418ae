"""Approximate queries stay within their stated error of exact answers."""

import bisect
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from towerline.functions import parse_wall_time
from towerline.plans import mobility, tagging, usage
from towerline.plans.tagging_sql import _category_ctes, _steps_ctes, SAMPLE_DAY_TYPE


def _duck(sql, base):
    con = duckdb.connect()
    for name in ("userflow", "pings", "cell_catalog", "category_weights"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _check_counts(got, exact):
    assert set(got) == set(exact)
    for key, (rows, est) in got.items():
        want_rows, want_distinct = exact[key]
        assert rows == want_rows
        assert abs(est - want_distinct) <= 0.05 * want_distinct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_reach(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {r[0]: (r[1], r[2]) for r in _duck(
        "SELECT site, count(*), count(DISTINCT mdn) FROM userflow "
        "WHERE site IS NOT NULL AND mdn IS NOT NULL GROUP BY site", base)}
    got = {r[0]: (r[1], r[2]) for r in usage.approx_site_reach(spark, base).collect()}
    _check_counts(got, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partition_subscribers(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {(r[0], r[1]): (r[2], r[3]) for r in _duck(
        "SELECT datelabel, loadstamp, count(*), count(DISTINCT mdn) FROM userflow GROUP BY 1, 2", base)}
    got = {(r[0], r[1]): (r[2], r[3]) for r in usage.approx_partition_subscribers(spark, base).collect()}
    _check_counts(got, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_visitors(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {(r[0], r[1]): (r[2], r[3]) for r in _duck(
        "SELECT base_station, CAST(start_time AS DATE), count(*), count(DISTINCT prod_inst_num_first_enc) "
        "FROM pings WHERE start_time IS NOT NULL AND base_station IS NOT NULL GROUP BY 1, 2", base)}
    got = {(r[0], r[1]): (r[2], r[3]) for r in mobility.approx_station_visitors(spark, base).collect()}
    _check_counts(got, exact)


def _check_quantiles(got, values, qs):
    for key, (n, *estimates) in got.items():
        data = sorted(values[key])
        assert n == len(data)
        for q, est in zip(qs, estimates):
            assert est in data
            lo, hi = bisect.bisect_left(data, est), bisect.bisect_right(data, est)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bytes_quantiles(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    values = defaultdict(list)
    for t, b in _duck("SELECT url_type, download_bytes FROM userflow "
                      "WHERE url_type IS NOT NULL AND download_bytes IS NOT NULL", base):
        values[t].append(b)
    got = {r[0]: tuple(r[1:]) for r in usage.approx_bytes_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    _check_quantiles(got, values, (0.5, 0.95, 0.99))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dwell_quantiles(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    sql = f"WITH {_steps_ctes('pings', SAMPLE_DAY_TYPE)},{_category_ctes()} " \
          "SELECT cat, dwell FROM tagged WHERE dwell > 0"
    values = defaultdict(list)
    for cat, dwell in _duck(sql, base):
        values[cat].append(dwell)
    got = {r[0]: tuple(r[1:]) for r in tagging.approx_dwell_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    _check_quantiles(got, values, (0.5, 0.9))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_site_reach(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    spark.read.parquet(f"{base}/userflow.parquet").select(
        "site", "mdn", F.to_date(parse_wall_time("starttime")).alias("day")).dropna().createOrReplaceTempView("reach_rows")
    exact = spark.sql("""
        SELECT site, d AS day, count(*) AS records, count(DISTINCT mdn) AS subscribers FROM (
            SELECT site, mdn, explode(sequence(day, least(day + 6, (SELECT max(day) FROM reach_rows)))) AS d FROM reach_rows)
        GROUP BY site, d""").collect()
    got = {(r.site, r.day): r for r in usage.rolling_site_reach(spark, base).collect()}
    assert len(got) == len(exact)
    for r in exact:
        found = got[r.site, r.day]
        assert found.records == r.records and abs(found.subscribers_est - r.subscribers) <= 0.05 * r.subscribers
