"""Predictions cover the population to be predicted and respect their value ranges."""

import math
from datetime import datetime

import duckdb
import pytest

from towerline.plans import prediction


@pytest.fixture(scope="module")
def expected_ids(data_root):
    base = f"{data_root}/sf0.01"
    rows = duckdb.sql(f"SELECT DISTINCT prod_inst_num_first_enc FROM read_parquet('{base}/guess_pings.parquet') "
                      "WHERE prod_inst_num_first_enc IS NOT NULL").fetchall()
    return {r[0] for r in rows}


def test_gender(spark, small_dir, expected_ids):
    rows = prediction.predict_gender(spark, small_dir).collect()
    assert {r["mdn"] for r in rows} == expected_ids and len(rows) == len(expected_ids)
    for r in rows:
        assert 0.0 <= r["p_male"] <= 1.0
        assert r["gender"] == ("男" if r["p_male"] >= 0.5 else "女")


def test_band(spark, small_dir, expected_ids):
    rows = prediction.predict_age_band(spark, small_dir).collect()
    assert {r["mdn"] for r in rows} == expected_ids and len(rows) == len(expected_ids)
    assert all(1 <= r["band"] <= 7 for r in rows)


def test_evaluation_is_kept(spark, small_dir):
    import tempfile
    target = tempfile.mkdtemp(prefix="towerline-pred-") + "/gender"
    run = prediction.run_gender(spark, small_dir, target)
    row = spark.read.parquet(run.evaluation_table).first()
    assert row["model"] == "gender_accuracy"
    assert 0.0 <= row["score"] <= 1.0 and 0.5 <= row["baseline"] <= 1.0
