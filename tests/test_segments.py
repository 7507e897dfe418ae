"""Segments are tight groups around their centres; station categories follow how stations are used."""

import datetime as dt
import math

import numpy as np
import pytest

from towerline import SUBSCRIBER
from towerline.operators import segments, stations
from towerline.session import checkpoint_root

TAGS = "mdn string, wday_out_time bigint, wday_in_time bigint, eday_out_time bigint, eday_in_time bigint, wd_move_loc bigint"


@pytest.fixture(autouse=True)
def checkpoints(spark):
    checkpoint_root(spark)


def test_segments_of_made_up_rhythms(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(20_000, 80_000, (5, 4))
    times = np.concatenate([rng.normal(centre, 900, (60 * (i + 1), 4)) for i, centre in enumerate(centres)]).astype(int)
    times = np.concatenate([times, times[:50]])      # subscribers with equal times
    rows = [(f"s{i}", *map(int, t), 1) for i, t in enumerate(times)]
    members, summary = segments.subscriber_segments(spark.createDataFrame([*rows, (None, 1, 1, 1, 1, 1)], TAGS))
    found = {r.mdn: (r.segment, r.distance) for r in members.collect()}
    assert len(found) == len(rows)
    z = (times - times.mean(axis=0)) / times.std(axis=0)
    segment = np.array([found[f"s{i}"][0] for i in range(len(z))])
    distance = np.array([found[f"s{i}"][1] for i in range(len(z))])
    sizes = [int((segment == s).sum()) for s in range(1, 6)]
    assert sum(sizes) == len(z) and sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    means = np.array([z[segment == s].mean(axis=0) for s in range(1, 6)])
    to_all = np.sqrt(((z[:, None] - means) ** 2).sum(axis=2))
    np.testing.assert_allclose(distance, to_all[np.arange(len(z)), segment - 1], atol=1e-9)
    assert (to_all.min(axis=1) >= 0.99 * distance).mean() >= 0.99
    assert (distance ** 2).sum() <= 0.4 * (z ** 2).sum()
    kept = {r.segment: (r.members, r.wday_out_time) for r in summary.collect()}
    assert all(kept[s] == (sizes[s - 1], pytest.approx(times[segment == s, 0].mean())) for s in range(1, 6))


@pytest.mark.parametrize("different", [0, 1, 3, 5])
def test_segments_of_few_rhythms(spark, different):
    rows = [(f"s{i}", i % different, 5, 0, i % different * 7, 1) for i in range(4 * different)]
    members = segments.subscriber_segments(spark.createDataFrame(rows, TAGS))[0].collect()
    assert len(members) == len(rows) and len({r.segment for r in members}) == different
    assert all(math.isclose(r.distance, 0, abs_tol=1e-9) for r in members)


def _pings(stations_at):
    """Made-up pings: forty at each station, over ten days, at the given hour."""
    return [(f"p{i % 9}", dt.datetime(2016, 7, 1 + i % 10, hour, i), station) for station, hour in stations_at for i in range(40)]


def test_station_categories(spark):
    schema = f"{SUBSCRIBER} string, start_time timestamp_ntz, base_station string"
    known = [(f"day{i}", 10) for i in range(20)] + [(f"night{i}", 23) for i in range(20)]
    pings = spark.createDataFrame([*_pings([*known, ("new", 11), ("bar", 22)]), ("p", None, "untimed"), ("p", None, None)], schema)
    cells = [(s, 7 if s.startswith("day") else 3) for s, _ in known] + [("new", None), ("unseen", 5)]
    cells += [("day0", 9), ("night0", 8), ("night0", 8)]          # a tie, and a majority against 3
    labels = stations.station_labels(spark.createDataFrame(cells, "bs_id string, bs_cat_seq int"))
    assert {r.bs_id: r.label for r in labels.where("bs_id in ('day0', 'night0', 'new')").collect()} == {"day0": 7, "night0": 8}
    found, evaluation = stations.predict_categories(stations.station_features(pings), labels)
    predicted = {r.base_station: r.bs_cat_seq for r in found.collect()}
    assert set(predicted) == {"new", "bar", "untimed"} and (predicted["new"], predicted["bar"]) == (7, 3)
    assert evaluation.labelled == 40 and evaluation.score > evaluation.baseline
    # One category needs no model, and without any there is nothing to predict.
    one = stations.predict_categories(stations.station_features(pings), labels.where("bs_id = 'day1'"))[0]
    assert {r.bs_cat_seq for r in one.collect()} == {7}
    assert stations.predict_categories(stations.station_features(pings), labels.where("false"))[0].count() == 0
