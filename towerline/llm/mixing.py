"""Mix sources to target weights by fitting a subset of documents to each budget.

A source's target is its share of all words by weight, at most ``MAX_COPIES`` times
what it has.  It is met with whole copies of the source and, for what remains, with a
subset of its documents whose sizes add up to the rest.

The subset is chosen from counts alone: how many documents have each exact size.  Most
of the rest is spread over the sizes in proportion to those counts, so the mix keeps the
source's blend of short and long texts.  The last stretch, a few times the longest
document, is filled by dynamic programming over the counts left (a bounded knapsack).
Which documents of one size are taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerline.llm.tables import WORD, documents, running_start, stored
from towerline.operators.broadcast import bounded_broadcast

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 20
# The last stretch that is fitted exactly, in lengths of the longest document.
FITTED_LENGTHS = 4


def _key() -> Column:
    """A source's key, which is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("?"))


def _size() -> Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``key, source_size, target`` per source, from rows of ``source, key, size``.

    Sources in order of their names, null last, take the weights in turn.  A target stops at
    ``max_copies`` times the source's size; what is left over goes to the others by weight.
    """
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one"))
    turns = running_start(totals, [F.asc_nulls_last("source")], "one", "turn")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    sources = stored(turns.select("key", "source_size", weight.alias("weight")), "sources")
    most = F.col("source_size") * max_copies
    level, capped = 0.0, -1
    while True:
        over = most < F.col("weight") * F.lit(level)
        row = sources.agg(F.sum("source_size"), F.sum(F.when(over, most)), F.sum(F.when(~over, F.col("weight"))),
                          F.count_if(over)).first()
        if row[3] == capped or not row[2]:
            break
        capped, level = row[3], ((row[0] or 0) - (row[1] or 0)) / row[2]
    return sources.select("key", "source_size",
                          F.least(most.cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def fit(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget`` or just below."""
    order = np.argsort(-sizes)
    order = order[sizes[order] > 0]
    taken = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if budget <= 0 or not len(order):
        return taken
    longest = int(sizes[order[0]])
    spread = max(0, budget - FITTED_LENGTHS * longest) / total
    ideal = used = 0.0
    for i in order:
        ideal += spread * float(sizes[i]) * float(counts[i])
        taken[i] = min(int(counts[i]), max(0, int((ideal - used) // sizes[i])))
        used += float(taken[i] * sizes[i])
    rest = budget - int((taken * sizes).sum())
    # reached[s] is the bundle that first made the sum s; bundles of 1, 2, 4, ... documents cover every count.
    reached = np.full(rest + 1, -1, np.int64)
    reached[0] = 0
    bundles: list[tuple[int, int]] = [(0, 0)]
    for i in order:
        left, many = min(int(counts[i] - taken[i]), rest // int(sizes[i])), 1
        while left > 0 and reached[rest] < 0:
            many = min(many, left)
            step = many * int(sizes[i])
            bundles.append((i, many))
            new = np.flatnonzero((reached[:rest + 1 - step] >= 0) & (reached[step:] < 0)) + step
            reached[new] = len(bundles) - 1
            left, many = left - many, many * 2
        if reached[rest] >= 0:
            break
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        i, many = bundles[reached[at]]
        taken[i] += many
        at -= many * int(sizes[i])
    return taken


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """One row per source and size: ``key, size, source_size, target, copies, last_draw``.

    Every document of that source and size is taken ``copies`` times, and once more if its
    draw is at most ``last_draw`` (null: none is).
    """
    sizes = stored(docs.select("source", _key().alias("key"), _size().alias("size"), _draw(seed).alias("draw")), "sizes")
    targets = source_targets(sizes, weights, max_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    budgets = targets.withColumn("copies", whole.cast("int")).withColumn(
        "budget", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long"))
    counts = sizes.groupBy("key", "size").agg(F.count(F.lit(1)).alias("documents"))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows["picked"] = fit(rows["size"].to_numpy(), rows["documents"].to_numpy(), int(rows["budget"].iloc[0]))
        return rows

    # A source's distinct sizes are at most as many as the words of its longest document.
    joined = counts.join(budgets, "key")
    picks = stored(joined.groupBy("key").applyInPandas(fitted, f"{_ddl(joined)}, picked bigint"), "picks")
    return _with_last_draw(picks, sizes).select("key", "size", "source_size", "target", "copies", "last_draw")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{n} {t}" for n, t in df.dtypes)


def _with_last_draw(picks: DataFrame, sizes: DataFrame) -> DataFrame:
    """The draw of the last document picked per source and size.

    Draws are counted in 1,024 slots first, so that only the slot with the last one is sorted,
    however many documents share one source and size.
    """
    slot = F.shiftright("draw", 54).alias("slot")
    some = picks.where((F.col("picked") > 0) & (F.col("picked") < F.col("documents"))).select("key", "size", "picked")
    drawn = sizes.join(bounded_broadcast(some), ["key", "size"]).select("key", "size", "picked", "draw", slot)
    slots = drawn.groupBy("key", "size", "picked", "slot").agg(F.count(F.lit(1)).alias("in_slot"))
    upto = F.sum("in_slot").over(Window.partitionBy("key", "size").orderBy("slot"))
    last_slot = (slots.withColumn("upto", upto)
                 .where((F.col("upto") >= F.col("picked")) & (F.col("upto") - F.col("in_slot") < F.col("picked")))
                 .select("key", "size", "slot", (F.col("picked") - F.col("upto") + F.col("in_slot")).alias("nth")))
    row = F.row_number().over(Window.partitionBy("key", "size", "slot").orderBy("draw"))
    last = (drawn.join(bounded_broadcast(last_slot), ["key", "size", "slot"]).withColumn("row", row)
            .where(F.col("row") == F.col("nth")).select("key", "size", F.col("draw").alias("partial")))
    every = F.when((F.col("picked") > 0) & (F.col("picked") == F.col("documents")), F.lit((1 << 63) - 1))
    return picks.join(last, ["key", "size"], "left").withColumn("last_draw", F.coalesce(every, "partial"))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each document."""
    again = F.when(F.col("_draw") <= F.col("last_draw"), 1).otherwise(0)
    return (docs.withColumns({"key": _key(), "size": _size(), "_draw": _draw(seed)})
            .join(bounded_broadcast(plan), ["key", "size"])
            .withColumn("copies", F.col("copies") + again).drop("key", "_draw", "last_draw"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
        seed: int = SEED) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix takes it.

    Texts without a word, null ones included, have size 0 and are taken with whole copies of their
    source only.  Rows that repeat an id are drawn together.  An empty table gives an empty mix.
    """
    named = with_copies(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text"),
                        mixing_plan(docs, weights, max_copies, seed), seed)
    return named.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    return with_copies(docs, mixing_plan(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
