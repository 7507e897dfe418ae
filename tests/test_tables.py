"""Tables of the catalog, and joins of bucketed ones."""

import uuid

from pyspark.sql import functions as F

from towerline.operators.usage import cohort_usage
from towerline.plans import usage
from towerline.sources.tables import Tables, save_bucketed
from tests.oracle import normalized


def test_jobs_on_bucketed_catalog_tables(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    t = Tables(spark, base)
    database = f"month_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
    save_bucketed(t.userflow, f"{database}.userflow", "mdn", 4)
    save_bucketed(t.cohort, f"{database}.cohort", "dev_no", 4, f"{tmp_path}/cohort")
    named = f"catalog:{database}"
    assert normalized(usage.cohort_join(spark, named).collect()) == normalized(usage.cohort_join(spark, base).collect())
    tables = Tables(spark, named)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = tables.userflow.join(tables.cohort, F.col("mdn") == F.col("dev_no"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert normalized(cohort_usage(tables.userflow, tables.cohort).collect()) == normalized(cohort_usage(t.userflow, t.cohort).collect())
    for name in ("userflow", "cohort"):
        spark.sql(f"DROP TABLE {database}.{name}")
