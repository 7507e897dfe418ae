"""Graphs over pings: co-located subscriber pairs, their components, station ranks.

Iterative algorithms run as DataFrame loops.  Each round's state is cut
from its lineage with a reliable checkpoint (to the folder named by
``spark.checkpoint.dir``), so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerline import SUBSCRIBER
from towerline.operators.broadcast import MAX_BROADCAST_IDS, bounded_broadcast
from towerline.operators.lineage import materialize

# A slot with more distinct subscribers than this is a crowd and is ignored.
CROWD_SIZE = 200
# Pairs must share at least this many slots.
MIN_SHARED_SLOTS = 3
DAMPING = 0.85
TOLERANCE = 1e-10
# PageRank rounds chained lazily between convergence checks.
ROUNDS_PER_CHECK = 8


def _hour_start(ts):
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def numbered(ids: DataFrame, name: str) -> DataFrame:
    """The distinct values of the column ``name``, and a ``number`` from 0 that follows their order.

    Numbers stand for long ids where many of them are shuffled.
    """
    rows = materialize(ids.select(name).distinct().repartitionByRange(name).sortWithinPartitions(name)
                       .withColumn("_id", F.monotonically_increasing_id()))
    # The upper bits of ``_id`` name the partition, the lower 33 count its rows.
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select("_part", before.alias("_start"))
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .select(name, (F.col("_start") + place).cast("int").alias("number")))


def _repeated_pairs(met: pa.Table, min_shared: int) -> pa.RecordBatch:
    """Count how often each subscriber ``a`` meets each of the ``others``; keep pairs that meet ``min_shared`` times."""
    others = met["others"].combine_chunks()
    sizes, b = others.value_lengths().to_numpy(), others.flatten().to_numpy()
    a, slots = np.repeat(met["a"].to_numpy(), sizes), np.repeat(met["slot_start"].to_numpy(), sizes)
    pair = a.astype(np.int64) << 32 | b
    order = np.argsort(pair, kind="stable")  # the earliest slot of each pair stays first
    starts = np.flatnonzero(np.r_[True, np.diff(pair[order]) != 0])
    times = np.diff(np.r_[starts, len(pair)])
    first = order[starts[times >= min_shared]]
    return pa.RecordBatch.from_pydict({"a": a[first], "b": b[first], "shared_slots": times[times >= min_shared],
                                       "first_slot_time": slots[first]})


def _numbered_pairs(pings: DataFrame, crowd_size: int, min_shared: int) -> tuple[DataFrame, DataFrame]:
    """``a, b, shared_slots, first_slot_time`` of co-located subscribers by number, and the ``_sub, number`` of each.

    Each subscriber's slots are brought together with the lists of others
    there, so a meeting takes four bytes in the shuffle.
    """
    timed = (pings
             .where(F.col(SUBSCRIBER).isNotNull() & F.col("start_time").isNotNull()
                    & F.col("base_station").isNotNull())
             .select("base_station", _hour_start(F.col("start_time")).alias("slot_start"),
                     F.col(SUBSCRIBER).alias("_sub")))
    names = numbered(timed, "_sub")
    slots = (timed.join(bounded_broadcast(names, MAX_BROADCAST_IDS), "_sub")
             .groupBy("base_station", "slot_start").agg(F.sort_array(F.collect_set("number")).alias("_there"))
             .where(F.size("_there").between(2, crowd_size)))
    met = (slots.select("slot_start", "_there", F.posexplode("_there").alias("_place", "a"))
           .where(F.col("_place") < F.size("_there") - 1)
           .select("a", "slot_start", F.slice("_there", F.col("_place") + 2, F.size("_there")).alias("others")))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last subscriber's rows, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            a, cut = batch["a"].to_numpy(), 0
            if not held or a[-1] != held[-1]["a"][0].as_py():
                cut = int(np.searchsorted(a, a[-1]))
                if ready := [*held, *([batch[:cut]] if cut else [])]:
                    yield _repeated_pairs(pa.Table.from_batches(ready), min_shared)
                held = []
            held.append(batch[cut:])
        if held:
            yield _repeated_pairs(pa.Table.from_batches(held), min_shared)

    return (met.repartition("a").sortWithinPartitions("a", "slot_start")
            .mapInArrow(each, "a int, b int, shared_slots bigint, first_slot_time timestamp_ntz")), names


def _named(rows: DataFrame, names: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with the subscriber ids of its number columns under new names."""
    names = bounded_broadcast(names, MAX_BROADCAST_IDS)
    for number, name in columns.items():
        rows = rows.join(names.select(F.col("number").alias(number), F.col("_sub").alias(name)), number).drop(number)
    return rows


def colocated_pairs(pings: DataFrame, crowd_size: int = CROWD_SIZE,
                    min_shared: int = MIN_SHARED_SLOTS) -> DataFrame:
    """Pairs of subscribers seen at the same station in the same hour repeatedly.

    Slots are (station, day, hour).  Crowded slots are dropped before any
    pair is formed, so each slot yields at most ``crowd_size`` choose 2 pairs.
    """
    pairs, names = _numbered_pairs(pings, crowd_size, min_shared)
    return (_named(pairs, names, {"a": "subscriber_a", "b": "subscriber_b"})
            .select("subscriber_a", "subscriber_b", "shared_slots", "first_slot_time"))


def connected_components(spark: SparkSession, edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Each node with the least node id of its component.

    Returns ``node, component``.  First every node joins its least neighbour,
    which leaves few edges of dense groups.  On the rest, every round gives
    each node the least label among itself and its neighbours, then lets it
    jump to its label's label, which halves long chains round after round.
    """
    edges = materialize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")))
    joined = materialize(_both_ways(edges).groupBy(F.col("a").alias("node"))
                         .agg(F.least("a", F.min("b")).alias("component")))
    left = (edges.join(joined.select(F.col("node").alias("a"), F.col("component").alias("_a")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("component").alias("_b")), "b")
            .where(F.col("_a") != F.col("_b"))
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
    labels = _spread_labels(materialize(_both_ways(left)))
    return (joined.join(labels.select(F.col("node").alias("component"), F.col("component").alias("_least")), "component", "left")
            .select("node", F.coalesce("_least", "component").alias("component")))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _spread_labels(both: DataFrame) -> DataFrame:
    """``node, component`` over edges ``a, b`` that are listed both ways.

    Labels only decrease and always name a node of the same component, so when
    no label changes every node holds its component's least id.
    """
    labels = materialize(both.select(F.col("a").alias("node")).distinct()
                  .withColumn("component", F.col("node")))
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_offer")))
        spread = labels.join(offers, "node", "left").select(
            "node", F.col("component").alias("_old"),
            F.least("component", F.coalesce("_offer", "component")).alias("component"))
        hop = spread.select(F.col("node").alias("component"), F.col("component").alias("_hop"))
        updated = (spread.join(hop, "component", "left")
                   .select("node", "_old",
                           F.least("component", F.coalesce("_hop", "component")).alias("component")))
        updated = materialize(updated.withColumn("_changed", F.col("component") < F.col("_old"))
                       .drop("_old"))
        if updated.where(F.col("_changed")).limit(1).count() == 0:
            return updated.drop("_changed")
        labels = updated.drop("_changed")


def colocation_components(spark: SparkSession, pings: DataFrame) -> DataFrame:
    """Each subscriber in a co-located pair, the least id of its connected group, and the group's size."""
    pairs, names = _numbered_pairs(pings, CROWD_SIZE, MIN_SHARED_SLOTS)
    comps = connected_components(spark, pairs, "a", "b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # Numbers follow the order of the ids, so the least number is that of the least id.
    return (_named(comps.join(sizes, "component").withColumnRenamed("component", "least"), names,
                   {"node": "subscriber", "least": "component"})
            .select("subscriber", "component", "size"))


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = DAMPING,
             tolerance: float = TOLERANCE) -> DataFrame:
    """Weighted PageRank over ``src, dst, weight`` edges; returns ``node, rank``.

    The rank of nodes without outgoing edges is spread evenly over all nodes,
    like the random jump.  Because both spreads are uniform, the ranks are the
    normalised solution of ``x = (1 - d) / N + d * (flow along edges)``, in
    which dangling rank simply leaves; each round then needs no global total.
    Rounds run until the total change of ``x`` is far below ``tolerance``,
    and the result is divided by its sum.
    """
    nodes = materialize(edges.select(F.col("src").alias("node"))
                 .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if not n:
        return nodes.withColumn("rank", F.lit(0.0))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = materialize(edges.join(out_weight, "src")
                 .select("src", "dst", (F.col("weight") / F.col("_out")).alias("_share")))
    base = (1 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        flow = (links.join(x.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("_share")).alias("_in")))
        return nodes.join(flow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))

    x = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    while True:
        before = x
        for _ in range(ROUNDS_PER_CHECK - 1):
            before = step(before)
        before = materialize(before)
        x = materialize(step(before))
        change = (x.join(before.withColumnRenamed("rank", "_before"), "node")
                  .agg(F.sum(F.abs(F.col("rank") - F.col("_before")))).first()[0])
        if change is None or change < tolerance * (1 - damping) / 100:
            break
    total = x.agg(F.sum("rank")).first()[0]
    return x.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
