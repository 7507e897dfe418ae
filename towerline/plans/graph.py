"""Graph jobs: co-located pairs, their connected groups and station ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.operators import graph as ops
from towerline.operators.mobility import od_flows as flows
from towerline.operators.sequence import sequence_pings
from towerline.sources.tables import Tables


def colocated_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.colocated_pairs(Tables(spark, base_dir).pings)


def colocation_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.colocation_components(spark, Tables(spark, base_dir).pings)


def station_transition_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of stations over the moves observed between them."""
    moves = flows(sequence_pings(Tables(spark, base_dir).pings))
    edges = (moves.groupBy(F.col("from_station").alias("src"), F.col("to_station").alias("dst"))
             .agg(F.sum("moves").cast("double").alias("weight")))
    return ops.pagerank(spark, edges).select(F.col("node").alias("base_station"), "rank")
