"""Random small ping histories, built to hit the rare tagging paths, against the SQL rules."""

import datetime as dt
import random
import tempfile

import pytest

from towerline.operators.calendar import sample_calendar
from towerline.operators.sequence import sequence_pings
from towerline.operators.tagging import mobility_tags
from towerline.plans import tagging_sql as sql
from tests.oracle import assert_same

SUB = "prod_inst_num_first_enc"


def _dataset(seed):
    """Made-up catalog, weights and pings with ties, nulls, midnights and unknown stations."""
    rnd = random.Random(seed)
    stations = [f"S{i}" for i in range(8)]
    cells, seq = [], 1
    for st in stations[:6]:
        for code in rnd.sample(["1", "2", "3"], rnd.randint(1, 3)):
            for _ in range(rnd.choice([1, 1, 2])):
                cells.append((seq, st, f"{st}-{code}", rnd.choice([1, 2, 3, 4, 13, 14, 15, None])))
                seq += 1
    weights = [(1, 1, "a"), (2, 10, "b"), (3, 100, "c"), (14, None, "n")]
    if seed % 2:
        weights.append((15, 1000, "u"))
    days = [26, 27, 28, 30, 31]
    pings = []
    for s in range(6):
        sub = f"sub{s}" if s < 5 else None
        for _ in range(rnd.randint(3, 40)):
            day = rnd.choice(days)
            if rnd.random() < 0.1:
                ts = dt.datetime(2016, 7, day, 0, 0, 0)
            else:
                ts = dt.datetime(2016, 7, day, rnd.randint(0, 23), rnd.choice([0, 0, 15, 59]),
                                 rnd.choice([0, 1]))
            station = rnd.choice(stations + [None]) if rnd.random() < 0.9 else "X"
            sector = rnd.choice(["1", "2", "3", "9", None])
            row = (sub, ts if rnd.random() > 0.03 else None, station, sector, "0", "20160726", "01")
            pings.append(row)
            if rnd.random() < 0.1:
                pings.append(row)
    return cells, weights, pings


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_random_histories(spark, seed):
    cells, weights, pings = _dataset(seed)
    base = tempfile.mkdtemp(prefix="towerline-random-")
    spark.createDataFrame(cells, "bs_seq int, bs_id string, bs_sector string, bs_cat_seq int") \
        .write.parquet(f"{base}/cell_catalog.parquet")
    spark.createDataFrame(weights, "bs_cat_seq int, bs_weight_mul long, bs_cat_desc string") \
        .write.parquet(f"{base}/category_weights.parquet")
    spark.createDataFrame(pings, f"{SUB} string, start_time timestamp_ntz, base_station string, "
                                 "sector string, power_flag string, datelabel string, loadstamp string") \
        .write.parquet(f"{base}/pings.parquet")
    p = spark.read.parquet(f"{base}/pings.parquet")
    c = spark.read.parquet(f"{base}/cell_catalog.parquet")
    w = spark.read.parquet(f"{base}/category_weights.parquet")
    for chunk in (60, 3600, 86400):
        got = sequence_pings(p, c, w, chunk).select(
            SUB, "ping_order", "start_time", "base_station", "sector",
            "bs_cat_seq", "bs_weight_mul", "defaulted")
        assert_same(got, sql.PING_CATEGORIES_SQL, base)
    assert_same(mobility_tags(p, c, w, sample_calendar(spark)), sql.MOBILITY_TAGS_SQL, base)
