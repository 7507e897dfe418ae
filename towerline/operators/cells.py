"""Matching pings to catalog cells, and reports on the cell catalog.

A ping names a base station and a sector code.  Its cell is the catalog row
with that station whose sector label ends in the code; when there is none,
any cell of the station stands in.  Among several candidates the lowest
``bs_seq`` wins, so results repeat from run to run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline import SUBSCRIBER
from towerline.functions import sector_code
from towerline.operators.broadcast import bounded_broadcast, within_rows

# Category given to a ping whose cell has none, and to a first ping with no cell.
UNKNOWN_CATEGORY = 15


def first_per_key(df: DataFrame, keys: list[Column], order: Column,
                  values: list[str], name: str) -> DataFrame:
    """One row per key: the ``values`` of the row that is least by ``order``, as struct ``name``.

    An aggregate, so each key is reduced before the shuffle, however many
    rows it has.
    """
    return df.groupBy(*keys).agg(F.min_by(F.struct(*values), order).alias(name))


def exact_cells(cells: DataFrame) -> DataFrame:
    """One row per (station, sector code): the lowest ``bs_seq`` and its category."""
    return first_per_key(cells, [F.col("bs_id").alias("_x_station"),
                                 sector_code("bs_sector").alias("_x_code")],
                         F.col("bs_seq"), ["bs_seq", "bs_cat_seq"], "_x")


def station_cells(cells: DataFrame) -> DataFrame:
    """One row per station: its lowest ``bs_seq`` and that cell's category."""
    return first_per_key(cells, [F.col("bs_id").alias("_f_station")],
                         F.col("bs_seq"), ["bs_seq", "bs_cat_seq"], "_f")


def resolve_cells(pings: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``exact``, ``hit``, ``bs_seq`` and ``matched_cat_seq`` to every ping.

    Both lookups are reduced to one row per key before joining, so no ping is
    multiplied, and are broadcast when their size allows.
    """
    # Both lookups are reductions of the catalog, so one bound covers them.
    small = within_rows(cells)
    exact = bounded_broadcast(exact_cells(cells), known_small=small)
    fallback = bounded_broadcast(station_cells(cells), known_small=small)
    joined = (pings
              .join(exact, (F.col("base_station") == F.col("_x_station"))
                    & (F.col("sector") == F.col("_x_code")), "left")
              .join(fallback, F.col("base_station") == F.col("_f_station"), "left"))
    exact_hit = F.col("_x_station").isNotNull()
    hit = exact_hit | F.col("_f_station").isNotNull()
    chosen = F.when(exact_hit, F.col("_x")).otherwise(F.col("_f"))
    return (joined
            .withColumn("exact", exact_hit)
            .withColumn("hit", hit)
            .withColumn("bs_seq", chosen["bs_seq"])
            .withColumn("matched_cat_seq", chosen["bs_cat_seq"])
            .drop("_x_station", "_x_code", "_x", "_f_station", "_f"))


def cell_resolution(pings: DataFrame, cells: DataFrame) -> DataFrame:
    """Every ping row, repeats kept, with the cell the tagging uses for it."""
    base = pings.select(SUBSCRIBER, "start_time", "base_station", "sector")
    return resolve_cells(base, cells).select(
        SUBSCRIBER, "start_time", "base_station", "sector",
        "exact", "hit", "bs_seq", "matched_cat_seq")


def catalog_conflicts(cells: DataFrame) -> DataFrame:
    """Station and sector codes listed by more than one catalog row."""
    grouped = (cells
               .groupBy("bs_id", sector_code("bs_sector").alias("sector_code"))
               .agg(F.count(F.lit(1)).alias("cells"),
                    F.min_by(F.struct("bs_seq", "bs_cat_seq"), F.col("bs_seq")).alias("_c"),
                    F.array_sort(F.collect_set("bs_cat_seq")).alias("categories"))
               .where(F.col("cells") >= 2))
    return grouped.select(
        "bs_id", "sector_code", "cells",
        F.col("_c.bs_seq").alias("chosen_bs_seq"),
        F.col("_c.bs_cat_seq").alias("chosen_cat_seq"),
        "categories",
        (F.size("categories") > 1).alias("conflicting"))


def unknown_station_report(pings: DataFrame, cells: DataFrame) -> DataFrame:
    """Stations seen in pings that no catalog row names."""
    known = bounded_broadcast(cells.select(F.col("bs_id").alias("base_station")).distinct())
    return (pings
            .where(F.col("base_station").isNotNull())
            .join(known, "base_station", "left_anti")
            .groupBy("base_station")
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.count_distinct(SUBSCRIBER).alias("subscribers"),
                 F.min("start_time").alias("first_seen"),
                 F.max("start_time").alias("last_seen")))
