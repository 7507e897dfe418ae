"""Groups of subscribers with a similar daily rhythm, by k-means over their mean leave and return times."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIMES = ["wday_out_time", "wday_in_time", "eday_out_time", "eday_in_time"]
SEGMENTS = 5
# K-means depends on where it starts, so the tightest of several runs is taken.
STARTS = 6
MAX_ROUNDS = 300
SEED = 20160701


def _standardised(tags: DataFrame) -> DataFrame:
    """``tags`` with each time as ``z_...``: minus its mean, over its population deviation (0 if all are equal)."""
    spread = tags.agg(*[F.avg(c).alias(f"m_{c}") for c in TIMES], *[F.stddev_pop(c).alias(f"s_{c}") for c in TIMES]).first()
    return tags.select("*", *[
        ((F.col(c) - spread[f"m_{c}"]) / spread[f"s_{c}"] if spread[f"s_{c}"] else F.lit(0.0)).alias(f"z_{c}") for c in TIMES])


def _squared_distance(centre: str) -> Column:
    return sum((F.pow(F.col(f"z_{c}") - F.col(f"{centre}.{c}"), 2) for c in TIMES), F.lit(0.0))


def subscriber_segments(tags: DataFrame, segments: int = SEGMENTS) -> tuple[DataFrame, DataFrame]:
    """Each subscriber's segment, and what the segments are.

    Returns ``mdn, segment, distance`` (from the segment's centre, the mean of its members) and
    ``segment, members`` with the mean of each time.  Segment 1 has the most members.  There are fewer
    segments only if fewer feature rows differ.  Rows without ``mdn`` are left out; no rows give no segments.

    Equal feature rows are one point with a weight, so the clustering works on as many points as there
    are different rhythms.
    """
    known = _standardised(tags.where(F.col("mdn").isNotNull()).select("mdn", *TIMES).checkpoint())
    points = known.groupBy(*[f"z_{c}" for c in TIMES]).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points = VectorAssembler(inputCols=[f"z_{c}" for c in TIMES], outputCol="features").transform(points).checkpoint()
    wanted = min(segments, points.limit(segments).count())
    if wanted < 2:
        named = known.withColumn("_cluster", F.lit(0))
    else:
        best = None
        for start in range(STARTS):
            model = KMeans(k=wanted, seed=SEED + start, maxIter=MAX_ROUNDS, tol=1e-9, initMode="random", weightCol="weight").fit(points)
            filled = sum(size > 0 for size in model.summary.clusterSizes)
            if best is None or (filled, -model.summary.trainingCost) > best[:2]:
                best = filled, -model.summary.trainingCost, model
        clusters = best[2].transform(points).select(*[F.col(f"z_{c}").alias(f"p_{c}") for c in TIMES], F.col("prediction").alias("_cluster"))
        same = [F.col(f"z_{c}") == F.col(f"p_{c}") for c in TIMES]
        named = known.join(clusters, same).drop(*[f"p_{c}" for c in TIMES])

    summary = named.groupBy("_cluster").agg(
        F.count(F.lit(1)).alias("members"), *[F.avg(c).alias(c) for c in TIMES],
        F.struct(*[F.avg(f"z_{c}").alias(c) for c in TIMES]).alias("_centre"))
    # At most ``segments`` rows are ranked here.
    summary = summary.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("members"), "_cluster"))).checkpoint()
    placed = named.join(F.broadcast(summary.select("_cluster", "segment", "_centre")), "_cluster").select(
        "mdn", "segment", F.sqrt(_squared_distance("_centre")).alias("distance"))
    return placed, summary.select("segment", "members", *TIMES)
