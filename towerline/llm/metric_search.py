"""Exact search for the vectors with the greatest inner product, through M-trees.

An M-tree groups vectors into pages.  Each page has a routing vector, and stores how far every
entry lies from it and how far the entries below an entry reach (its covering radius).  A search
follows the most promising page first and stops when no page left can hold a better match.  By
the triangle inequality, the stored distances rule out most entries of a near-by page before
their own distance is computed.

Inner products are no distances, so every vector gets one more coordinate that makes all of them
equally long.  The nearest vector is then the one with the greatest inner product.  Scores
themselves are sums of whole numbers and exact; only the bounds are rounded, and they are widened
by more than their rounding.

Spark deals the vectors out to as many trees as there is work for, by a hash of their ids, and sends
all queries to every tree.  Each tree answers with its best matches, and these are put together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.llm.vectors import matrix, whole_vectors
from towerline.sources.tables import read_table

MATCHES = 20
SCALE = 64
QUERY_EVERY = 20
# Entries of a page with vectors, and of a page with further pages.
PAGE_ROWS = 512
PAGE_CHILDREN = 16
# A tree is held by one task, so it has a bound; smaller ones are not worth the copies of the queries.
MAX_TREE_ROWS = 500_000
MIN_TREE_ROWS = 4_096
# How much bounds are widened, relative to the length of the vectors.
SLACK = 1e-9


@dataclass
class Page:
    """Entries with their distance from the page's routing vector and their covering radius (0 for single vectors)."""

    vectors: np.ndarray
    from_route: np.ndarray
    radius: np.ndarray
    rows: np.ndarray
    children: list[Page] | None = None


class MetricTree:
    """An M-tree over the rows of ``x`` with their ``ids``.

    Equal vectors are one entry that keeps its ``most`` least ids: a search for ``most`` matches returns no others.
    """

    def __init__(self, ids: np.ndarray, x: np.ndarray, most: int):
        self.most = most
        order = np.lexsort((ids, *x.T))
        ids, x = ids[order], x[order]
        fresh = np.concatenate(([True], (x[1:] != x[:-1]).any(axis=1)))
        again = np.concatenate(([False], ids[1:] == ids[:-1])) & ~fresh
        ids, fresh, x = ids[~again], fresh[~again], x[~again]
        starts = np.flatnonzero(fresh)
        self.ids = [part[:most] for part in np.split(ids, starts[1:])]
        self.least = ids[starts]
        x = x[starts]
        squares = (x * x).sum(axis=1).astype(float)
        self.longest = float(squares.max())
        self.slack = SLACK * (1 + math.sqrt(self.longest))
        self.root = self._page(x, np.sqrt(self.longest - squares), np.arange(len(x)))[1]

    def _page(self, x: np.ndarray, extra: np.ndarray, rows: np.ndarray) -> tuple[int, Page]:
        """The routing vector and the page of ``rows``, with further pages below if they are many."""
        def distances(rows: np.ndarray, route: int) -> np.ndarray:
            step = x[rows] - x[route]
            return np.sqrt((step * step).sum(axis=1) + (extra[rows] - extra[route]) ** 2)

        middle = x[rows].mean(axis=0)
        route = int(rows[np.argmin(((x[rows] - middle) ** 2).sum(axis=1))])
        if len(rows) <= PAGE_ROWS:
            return route, Page(x[rows], distances(rows, route), np.zeros(len(rows)), rows)
        seeds = rows[np.linspace(0, len(rows) - 1, PAGE_CHILDREN).astype(int)]
        nearest = np.argmin(np.stack([distances(rows, seed) for seed in seeds]), axis=0)
        parts = [rows[nearest == i] for i in range(PAGE_CHILDREN)]
        if max(map(len, parts)) > len(rows) * 3 // 4:
            parts = np.array_split(rows, PAGE_CHILDREN)
        parts = [part for part in parts if len(part)]
        routes, pages = zip(*(self._page(x, extra, part) for part in parts), strict=True)
        radius = np.array([distances(part, r).max() for part, r in zip(parts, routes, strict=True)])
        routes = np.array(routes)
        return route, Page(x[routes], distances(routes, route), radius, routes, list(pages))

    def search(self, query: np.ndarray) -> list[tuple[int, int]]:
        """``-score, id`` of the rows with the greatest inner products, ties by the lesser id."""
        length = float(query @ query) + self.longest

        def distance(score: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(length - 2.0 * score.astype(float), 0.0))

        scores, found = np.empty(0, query.dtype), np.empty(0, np.int64)
        within, number = math.inf, count()
        queue = [(0.0, next(number), self.root, None)]
        while queue:
            nearest, _, page, to_route = heappop(queue)
            if nearest > within:
                break
            vectors, rows, radius = page.vectors, page.rows, page.radius
            if to_route is not None and within < math.inf:
                close = np.abs(page.from_route - to_route) - radius <= within
                if not close.all():
                    vectors, rows, radius = vectors[close], rows[close], radius[close]
            else:
                close = None
            here = vectors @ query
            if page.children is not None:
                away = distance(here)
                bounds = np.maximum(away - radius - self.slack, 0.0)
                children = page.children if close is None else [page.children[i] for i in np.flatnonzero(close)]
                for bound, child, at in zip(bounds.tolist(), children, away.tolist(), strict=True):
                    if bound <= within:
                        heappush(queue, (bound, next(number), child, at))
                continue
            if len(scores) == self.most:
                better = here >= scores[-1]
                here, rows = here[better], rows[better]
            if len(here):
                scores, found = np.concatenate([scores, here]), np.concatenate([found, rows])
                best = np.lexsort((self.least[found], -scores))[:self.most]
                scores, found = scores[best], found[best]
                if len(scores) == self.most:
                    within = float(distance(scores[-1])) + self.slack
        matches = [(-int(score), int(i)) for score, row in zip(scores, found, strict=True) for i in self.ids[row]]
        return sorted(matches)[:self.most]


def _packed(rows: DataFrame, width: int, trees: int | None) -> DataFrame:
    """``tree, asked, ids, x`` with many vectors in a row, each entry in as few bytes as the block allows.

    Without ``trees`` the rows are queries, and every tree gets them.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, ids, x = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), width)
            kind = np.promote_types(np.min_scalar_type(int(x.min())), np.min_scalar_type(-int(x.max()) - 1))
            for part in np.unique(tree):
                here = tree == part
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([kind.str]), pa.array([ids[here].tobytes()]),
                     pa.array([x[here].astype(kind).tobytes()])], ["tree", "kind", "ids", "x"])

    tree = F.lit(0) if trees is None else F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int")
    return (rows.select(tree.alias("tree"), F.col("vec_id").cast("bigint"), "x")
            .mapInArrow(each, "tree int, kind string, ids binary, x binary"))


def best_matches(vectors: DataFrame, queries: DataFrame, most: int = MATCHES, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` vectors with the greatest inner product for each query.

    Both tables have ``vec_id, embedding``; entries are read as floor(scale * c).  Ranks start at 1, ties go to
    the lesser ``vec_id``.  Rows with the query's own id are no matches.

    Rows without an id and vectors that are null or hold null or non-finite entries take no part.  Rows that repeat
    id and vector count once.  An id that asks with several vectors gets the best matches of all of them.
    """
    spark = vectors.sparkSession
    named = F.col("vec_id").isNotNull()
    whole, asked = whole_vectors(vectors.where(named), scale), whole_vectors(queries.where(named), scale)
    width = whole.width
    slots = 2 * spark.sparkContext.defaultParallelism
    # Floating-point numbers multiply much faster, and hold whole numbers exactly up to their precision.
    largest = width * max(whole.largest, asked.largest) ** 2
    number = np.float32 if largest < 1 << 22 else np.float64 if largest < 1 << 51 else np.int64
    trees = max(1, min(slots, whole.count // MIN_TREE_ROWS), math.ceil(whole.count / MAX_TREE_ROWS))
    entries = _packed(whole.rows, width, trees).withColumn("asked", F.lit(False))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    questions = (_packed(asked.rows.where(F.size("x") == width), width, None)
                 .withColumn("tree", everywhere).withColumn("asked", F.lit(True)))
    # Each tree's vectors come before the queries, so a task holds one tree and reads queries block by block.
    dealt = (entries.unionByName(questions).repartitionById(trees, "tree")
             .sortWithinPartitions("tree", "asked"))
    match = pa.struct([("behind", pa.int64()), ("vec_id", pa.int64())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, gathered, tree = None, [], None
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                x = np.frombuffer(row["x"], row["kind"]).reshape(-1, width)
                if row["tree"] != current:
                    current, gathered, tree = row["tree"], [], None
                if not row["asked"]:
                    gathered.append((ids, x))
                    continue
                if tree is None:
                    if not gathered:
                        continue
                    tree = MetricTree(np.concatenate([i for i, _ in gathered]),
                                      np.concatenate([part.astype(number) for _, part in gathered]), most + 1)
                    gathered = []
                distinct, which = np.unique(x, axis=0, return_inverse=True)
                found = [tree.search(query) for query in distinct.astype(number)]
                matches = [[{"behind": s, "vec_id": i} for s, i in found[at] if i != own][:most]
                           for own, at in zip(ids.tolist(), which.ravel().tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(matches, pa.list_(match))], ["query_id", "matches"])

    ranked = (dealt.mapInArrow(each, "query_id bigint, matches array<struct<behind: bigint, vec_id: bigint>>")
              .groupBy("query_id").agg(F.flatten(F.collect_list("matches")).alias("matches")))
    best = F.slice(F.array_sort(F.array_distinct("matches")), 1, most)
    return ranked.select("query_id", F.posexplode(best).alias("place", "match")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "match.vec_id", (-F.col("match.behind")).alias("score"))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches in the ``embeddings`` table for every vector whose id is divisible by twenty."""
    vectors = read_table(spark, folder, "embeddings")
    return best_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
