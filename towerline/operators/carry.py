"""Running values along each key's ordered rows, computed chunk by chunk.

``chunked_scan`` gives every row the last non-null value of a column at or
before it, and running counts of flags, in key order.  Rows are windowed
within (key, chunk) only; one summary row per chunk carries the state from
chunk to chunk.  A key with a very large share of rows is thus spread over
as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline.operators.lineage import materialize


def chunked_scan(df: DataFrame, key: str, chunk: str, order_key: Column,
                 carries: dict[str, Column] | None = None,
                 counts: dict[str, Column] | None = None) -> DataFrame:
    """Add carried values and running counts along ``order_key`` within ``key``.

    ``chunk`` must be a column that never decreases along the order (a day
    number, for instance).  ``order_key`` is a sortable expression, usually a
    struct, that orders rows within a key; rows with equal keys must be
    interchangeable.  ``carries`` maps output names to value columns;
    ``counts`` maps output names to boolean columns.
    """
    carries = carries or {}
    counts = counts or {}
    df = df.withColumn("_ok", order_key)
    run = (Window.partitionBy(key, chunk).orderBy("_ok")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for out, value in carries.items():
        df = df.withColumn(f"_v_{out}", value)
        df = df.withColumn(f"_l_{out}", F.last(f"_v_{out}", ignorenulls=True).over(run))
    for out, flag in counts.items():
        df = df.withColumn(f"_f_{out}", F.coalesce(flag, F.lit(False)))
        df = df.withColumn(f"_r_{out}", F.sum(F.col(f"_f_{out}").cast("long")).over(run))

    df = materialize(df)
    aggs = [F.max_by(F.col(f"_v_{out}"), F.when(F.col(f"_v_{out}").isNotNull(), F.col("_ok")))
            .alias(f"_s_{out}") for out in carries]
    aggs += [F.count_if(F.col(f"_f_{out}")).alias(f"_n_{out}") for out in counts]
    summary = df.groupBy(key, chunk).agg(*aggs)
    before = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    seeds = summary.select(
        key, chunk,
        *[F.last(f"_s_{out}", ignorenulls=True).over(before).alias(f"_seed_{out}")
          for out in carries],
        *[F.coalesce(F.sum(f"_n_{out}").over(before), F.lit(0)).alias(f"_seed_{out}")
          for out in counts])
    out_df = df.join(seeds, [key, chunk])
    for out in carries:
        out_df = out_df.withColumn(out, F.coalesce(F.col(f"_l_{out}"), F.col(f"_seed_{out}")))
    for out in counts:
        out_df = out_df.withColumn(out, F.col(f"_r_{out}") + F.col(f"_seed_{out}"))
    helpers = ["_ok"] + [c for c in out_df.columns
                         if c.startswith(("_v_", "_l_", "_f_", "_r_", "_seed_"))]
    return out_df.drop(*helpers)
