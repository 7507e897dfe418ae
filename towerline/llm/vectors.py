"""Embedding vectors as whole numbers, which can be summed and compared exactly."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class WholeVectors:
    """``rows`` holds ``vec_id, x``; there are ``count`` of them, each with ``width`` entries of at most ``largest``."""

    rows: DataFrame
    count: int
    width: int
    largest: int


def whole_vectors(vectors: DataFrame, scale: int) -> WholeVectors:
    """Each entry c of ``embedding`` as floor(scale * c).

    Vectors that are null or empty, or hold null or non-finite entries, take no part.  Neither do
    vectors of another length than most (the longer of two lengths that are equally frequent).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.where(finite & (F.size("embedding") > 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    most = (rows.groupBy(F.size("x").alias("width"))
            .agg(F.count(F.lit(1)).alias("count"), F.greatest(F.max(F.array_max("x")), -F.min(F.array_min("x"))).alias("largest"))
            .orderBy(F.desc("count"), F.desc("width")).first())
    width, count, largest = most or (0, 0, 0)
    return WholeVectors(rows.where(F.size("x") == width), count, width, largest)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The lists of an Arrow column as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(-1, width)
