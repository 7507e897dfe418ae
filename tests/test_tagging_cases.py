"""Hand-worked tagging cases: each subscriber shows one rule of the tagging."""

import datetime as dt

import pytest

from towerline import SUBSCRIBER
from towerline.operators.calendar import sample_calendar
from towerline.operators.tagging import TaggingSteps, mobility_tags

CELLS = [(1, "A", "A1", 1), (2, "A", "A2", 2), (3, "B", "B1", 3), (4, "C", "C1", None),
         (5, "D", "D1", 4)]
WEIGHTS = [(1, 1, "one"), (2, 10, "two"), (3, 100, "three")]

# (subscriber, "day hh:mm[:ss]", station, sector); day is in July 2016.
PINGS = """
u1 26 06:00 A 1; u1 26 08:00 B 1; u1 26 18:00 B 1; u1 26 19:00 A 2; u1 30 10:00 A 9; u1 30 16:00 B 1
u2 26 07:00 A 1; u2 26 09:00:01 B 1; u2 28 12:00 A 1
u3 26 12:00 A 1; u3 28 07:00 A 1; u3 28 09:00:01 B 1
u4 26 00:00:00 A 1; u4 26 08:00 B 1; u4 26 09:00 B 1
u5 26 01:00 X 1; u5 26 02:00 B 1; u5 26 14:00 X 1; u5 26 15:00 C 1; u5 26 23:00 X 1
u6 31 00:00:01 A 1; u6 31 23:59:59 A 2
u7 27 08:00 A 1; u7 27 09:00 B 1
u8 26 06:00 B 1; u8 26 12:00 D 1
"""

EXPECTED = {
    "u1": (28800, 68400, 57600, 57600, 511, 301),
    "u2": (16201, 16201, 0, 0, 101, 0),
    "u3": (32401, 32401, 0, 0, 101, 0),
    "u4": (0, 0, 0, 0, 101, 0),
    "u5": (7200, 82800, 0, 0, 500, 0),
    "u6": (0, 0, 0, 0, 0, 91),
    "u7": (0, 0, 0, 0, 0, 0),
    "u8": (43200, 43200, 0, 0, 400, 0),
}


def parse_pings(text):
    rows = []
    for item in text.replace("\n", ";").split(";"):
        if not item.strip():
            continue
        sub, day, clock, station, sector = item.split()
        parts = [int(x) for x in clock.split(":")] + [0]
        ts = dt.datetime(2016, 7, int(day), parts[0], parts[1], parts[2])
        rows.append((sub, ts, station, sector))
    return rows


@pytest.fixture(scope="module")
def inputs(spark):
    pings = spark.createDataFrame(parse_pings(PINGS),
                                  f"{SUBSCRIBER} string, start_time timestamp_ntz, "
                                  "base_station string, sector string")
    cells = spark.createDataFrame(CELLS, "bs_seq int, bs_id string, bs_sector string, bs_cat_seq int")
    weights = spark.createDataFrame(WEIGHTS, "bs_cat_seq int, bs_weight_mul long, bs_cat_desc string")
    return pings, cells, weights, sample_calendar(spark)


@pytest.mark.parametrize("chunk_seconds", [3600, 60, 86400])
def test_worked_cases(inputs, chunk_seconds):
    pings, cells, weights, calendar = inputs
    rows = mobility_tags(pings, cells, weights, calendar, chunk_seconds).collect()
    got = {r["mdn"]: tuple(r[1:]) for r in rows}
    assert got == EXPECTED


def test_order_numbers_are_dense(inputs):
    pings, cells, weights, calendar = inputs
    steps = TaggingSteps(pings, cells, weights, calendar, chunk_seconds=3600)
    rows = steps.tagged.select(SUBSCRIBER, "ping_order").collect()
    by_sub = {}
    for r in rows:
        by_sub.setdefault(r[0], []).append(r[1])
    for orders in by_sub.values():
        assert sorted(orders) == list(range(1, len(orders) + 1))
