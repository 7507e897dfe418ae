"""The command-line runner finds the jobs and writes a result."""

import os
import tempfile

from towerline.__main__ import jobs, main
from towerline.plans.usage import read_extracted


def test_job_list():
    found = jobs()
    assert "mobility_tags" in found and "usage_rollup" in found
    assert "run_gender" not in found and "tag_population" not in found


def test_run_writes_parquet(spark, data_root):
    out = tempfile.mkdtemp(prefix="towerline-cli-") + "/rollup"
    assert main(["usage_rollup", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_extract_the_partitions_of_a_file(spark, data_root):
    root = tempfile.mkdtemp(prefix="towerline-cli-")
    with open(f"{root}/list.txt", "w", encoding="utf-8") as f:
        f.write("datelabel=20160705/loadstamp=02\nnothing\n")
    assert main(["extract_usage", f"{data_root}/sf0.01", f"{root}/usage"]) == 2
    assert main(["extract_usage", f"{data_root}/sf0.01", f"{root}/usage", "--manifest", f"{root}/list.txt"]) == 0
    found = read_extracted(spark, f"{root}/usage").select("datelabel", "loadstamp").distinct().collect()
    assert found == [("20160705", "02")]
