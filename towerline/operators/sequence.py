"""Per-subscriber ordering of pings, and the state carried along it.

Each subscriber's pings are ordered by time, then station, then sector (nulls
first).  The tagging rules need, for every ping, values that depend on the
pings before it: the previous ping of the same day, and the last known place
category and weight, which carry across days.

A window over a subscriber's whole history would put a very active
subscriber in one task.  Instead the work is split into chunks of
``chunk_seconds`` (one hour by default) within a day:

1. a window over each (subscriber, chunk) computes the values local to it;
2. one summary row per chunk is reduced with small windows over the
   subscriber's chunks into the state each chunk starts from;
3. the starting states are joined back by (subscriber, chunk).

No ping is stored on the way.  ``sequence_pings`` returns every ping, so it
reads and shuffles them twice, for the summaries and for the result.
``category_hours`` returns only sums per chunk and shuffles the pings once;
all tags are built on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline import SUBSCRIBER
from towerline.functions import int_div, second_of_day
from towerline.operators.broadcast import bounded_broadcast, within_rows
from towerline.operators.calendar import with_day_type
from towerline.operators.cells import UNKNOWN_CATEGORY, resolve_cells

DEFAULT_CHUNK_SECONDS = 3600


def ping_order() -> list[Column]:
    """Ping order within a subscriber: time, then station, then sector, nulls first."""
    return [F.col("start_time").asc(),
            F.col("base_station").asc_nulls_first(),
            F.col("sector").asc_nulls_first()]


def _order_key() -> Column:
    """A struct that sorts exactly like ``ping_order()``, for ``max_by``."""
    return F.struct(F.col("start_time"),
                    F.col("base_station").isNotNull(), F.col("base_station"),
                    F.col("sector").isNotNull(), F.col("sector"))


def _last_where_set(value: Column) -> Column:
    """Within a group, the value of the last row in ping order where it is not null."""
    return F.max_by(value, F.when(value.isNotNull(), _order_key()))


def timed_pings(pings: DataFrame) -> DataFrame:
    """Pings that can be ordered: non-null subscriber and time."""
    return (pings
            .where(F.col(SUBSCRIBER).isNotNull() & F.col("start_time").isNotNull())
            .select(SUBSCRIBER, "start_time", "base_station", "sector"))


def _chunked(p: DataFrame, chunk_seconds: int) -> DataFrame:
    if 86400 % chunk_seconds:
        raise ValueError("chunk_seconds must divide a day")
    per_day = 86400 // chunk_seconds
    return (p.withColumn("day", F.to_date("start_time"))
             .withColumn("second_of_day", second_of_day("start_time"))
             .withColumn("_chunk", F.unix_date("day").cast("long") * per_day
                         + int_div(F.col("second_of_day"), F.lit(chunk_seconds))))


def _zero_weight() -> Column:
    return F.struct(F.lit(0).cast("long").alias("w"))


def _weight_table(weights: DataFrame, key: str, value: str, small: bool) -> DataFrame:
    """Category weights as ``key -> struct(w)``, so a stored null weight is a set value."""
    return bounded_broadcast(weights.select(
        F.col("bs_cat_seq").alias(key),
        F.struct(F.col("bs_weight_mul").cast("long").alias("w")).alias(value)), known_small=small)


def _within_chunks(pings: DataFrame, cells: DataFrame | None, weights: DataFrame | None,
                   weights_small: bool, chunk_seconds: int) -> DataFrame:
    """Timed pings with what their own chunk tells: place in it, previous ping, category and weight.

    ``_cat_local`` is null for the pings ahead of the chunk's first hit, and ``_lw_carry``
    until a weight is set.
    """
    p = timed_pings(pings)
    if cells is not None:
        p = resolve_cells(p, cells)
        p = p.withColumn("_step", F.when(F.col("hit"), F.coalesce(
            F.col("matched_cat_seq"), F.lit(UNKNOWN_CATEGORY))))
    p = _chunked(p, chunk_seconds)
    in_chunk = Window.partitionBy(SUBSCRIBER, "_chunk").orderBy(*ping_order())
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = (p.withColumn("_rn", F.row_number().over(in_chunk))
          .withColumn("_prev", F.lag(F.struct("second_of_day", "base_station")).over(in_chunk)))
    if cells is None:
        return p
    p = p.withColumn("_cat_local", F.last("_step", ignorenulls=True).over(running))
    p = p.withColumn("_prev_cat_local", F.lag("_cat_local").over(in_chunk))
    p = p.join(_weight_table(weights, "_lw_cat", "_lw_row", weights_small),
               F.col("_cat_local") == F.col("_lw_cat"), "left")
    local_wstep = (F.when(F.col("hit") & F.col("matched_cat_seq").isNull(), _zero_weight())
                   .when(F.col("_cat_local").isNotNull(), F.col("_lw_row")))
    return (p.withColumn("_lwstep", local_wstep)
             .withColumn("_lw_carry", F.last("_lwstep", ignorenulls=True).over(running))
             .drop("_lw_cat", "_lw_row"))


def sequence_pings(pings: DataFrame, cells: DataFrame | None = None,
                   weights: DataFrame | None = None,
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Order each subscriber's timed pings and derive the per-ping tagging state.

    Always adds ``ping_order`` (1-based within the subscriber), ``day``,
    ``second_of_day``, ``prev_second`` and ``prev_station`` (of the previous
    ping that day; 0 and null if none), ``dwell`` and ``moved``.  With
    ``cells`` and ``weights`` it also adds the cell match (``exact``, ``hit``,
    ``bs_seq``, ``matched_cat_seq``), the effective ``bs_cat_seq``,
    ``bs_weight_mul`` and ``defaulted``, and ``prev_cat_seq`` (the previous
    ping's category that day, null for a day's first ping).

    Within a chunk, a ping's category is the last hit's category before it;
    the pings ahead of the chunk's first hit (its "leading" pings) take the
    category the chunk starts with.  Weights follow the same split: after the
    first hit they carry locally, and the leading pings' weight depends only
    on the starting category.  So one pass over the rows and one summary row
    per chunk determine everything.
    """
    categorize = cells is not None
    weights_small = categorize and within_rows(weights)
    p = _within_chunks(pings, cells, weights, weights_small, chunk_seconds)
    summary_aggs = [F.count(F.lit(1)).alias("_n"),
                    F.first("day").alias("day"),
                    F.max_by(F.struct("second_of_day", "base_station"), _order_key()).alias("_last")]
    if categorize:
        summary_aggs += [_last_where_set(F.col("_step")).alias("_last_step"),
                         _last_where_set(F.col("_lwstep")).alias("_last_lw"),
                         F.count_if(F.col("_cat_local").isNull()).alias("_n_leading")]

    summary = p.groupBy(SUBSCRIBER, "_chunk").agg(*summary_aggs)
    by_sub = Window.partitionBy(SUBSCRIBER).orderBy("_chunk")
    before = by_sub.rowsBetween(Window.unboundedPreceding, -1)
    by_day = Window.partitionBy(SUBSCRIBER, "day").orderBy("_chunk")
    seeds = summary.select(
        "*",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lag("_chunk").over(by_sub).isNull().alias("_first_chunk"),
        F.lag("_last").over(by_day).alias("_seed_prev"),
        *([F.last("_last_step", ignorenulls=True).over(before).alias("_seed_step")]
          if categorize else []))
    if categorize:
        seeds = _weight_seeds(seeds, weights, before, weights_small)
    seeds = seeds.drop("_n", "day", "_last", "_last_step", "_last_lw", "_n_leading")

    s = p.join(seeds, [SUBSCRIBER, "_chunk"])
    prev = F.when(F.col("_rn") == 1, F.col("_seed_prev")).otherwise(F.col("_prev"))
    s = (s.withColumn("ping_order", (F.col("_offset") + F.col("_rn")).cast("long"))
          .withColumn("prev_second", F.coalesce(prev["second_of_day"], F.lit(0)).cast("long"))
          .withColumn("prev_station", prev["base_station"]))
    has_prev = F.col("prev_second") != 0
    s = (s.withColumn("dwell", F.when(has_prev, F.col("second_of_day") - F.col("prev_second"))
                      .otherwise(F.lit(0)).cast("long"))
          .withColumn("moved", has_prev & F.coalesce(
              F.col("prev_station") != F.col("base_station"), F.lit(False))))
    helpers = ["_rn", "_prev", "_offset", "_first_chunk", "_seed_prev"]
    if not categorize:
        return s.drop(*helpers)

    leading = F.col("_cat_local").isNull()
    first_ping = (F.col("_rn") == 1) & F.col("_first_chunk")
    leading_weight = F.when(
        leading,
        F.when(F.col("_first_chunk"),
               F.when(F.col("_rn") == 1, _zero_weight())
               .otherwise(F.coalesce(F.col("_lead_w"), _zero_weight())))
        .otherwise(F.col("_lead_w"))).otherwise(F.col("_leading_exit"))
    weight = F.coalesce(F.col("_lw_carry"), leading_weight, F.col("_seed_w"))
    s = (s.withColumn("bs_cat_seq", F.coalesce(
            F.col("_cat_local"), F.col("_seed_step"), F.lit(UNKNOWN_CATEGORY)).cast("int"))
          .withColumn("defaulted", (F.col("hit") & F.col("matched_cat_seq").isNull())
                      | (~F.col("hit") & first_ping))
          .withColumn("bs_weight_mul", weight["w"]))
    # The previous ping's category that day: the category the previous chunk
    # ended with is the one this chunk starts with.
    started = F.coalesce(F.col("_seed_step"), F.lit(UNKNOWN_CATEGORY))
    prev_category = F.when(
        F.col("_rn") == 1, F.when(F.col("_seed_prev").isNotNull(), started)
    ).otherwise(F.coalesce(F.col("_prev_cat_local"), started))
    s = s.withColumn("prev_cat_seq", prev_category.cast("int"))
    return s.drop(*helpers, "_step", "_cat_local", "_prev_cat_local", "_lwstep", "_lw_carry",
                  "_seed_step", "_lead_w", "_leading_exit", "_seed_w")


def _weight_seeds(seeds: DataFrame, weights: DataFrame, before: Window,
                  weights_small: bool) -> DataFrame:
    """The weight each chunk starts from, and what its leading pings leave behind.

    Leading pings take the starting category: 15 in the subscriber's first
    chunk (whose first ping is defaulted to weight 0), else the last category
    seen before.  ``_lead_w`` is that category's weight row, ``_leading_exit``
    the last set weight among the leading pings, and ``_seed_w`` the last set
    weight of all earlier chunks.
    """
    lead_cat = F.when(F.col("_first_chunk"), F.lit(UNKNOWN_CATEGORY)).otherwise(
        F.coalesce(F.col("_seed_step"), F.lit(UNKNOWN_CATEGORY)))
    seeds = (seeds.withColumn("_lead_cat", lead_cat)
             .join(_weight_table(weights, "_lead_key", "_lead_w", weights_small),
                   F.col("_lead_cat") == F.col("_lead_key"), "left")
             .drop("_lead_cat", "_lead_key"))
    leading_exit = (F.when(F.col("_n_leading") == 0, F.lit(None))
                    .when(F.col("_first_chunk"),
                          F.when(F.col("_n_leading") >= 2,
                                 F.coalesce(F.col("_lead_w"), _zero_weight()))
                          .otherwise(_zero_weight()))
                    .otherwise(F.col("_lead_w")))
    seeds = seeds.withColumn("_leading_exit", leading_exit)
    chunk_exit = F.coalesce(F.col("_last_lw"), F.col("_leading_exit"))
    return (seeds.withColumn("_chunk_exit", chunk_exit)
            .withColumn("_seed_w", F.last("_chunk_exit", ignorenulls=True).over(before))
            .drop("_chunk_exit"))


def category_hours(pings: DataFrame, cells: DataFrame, weights: DataFrame,
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """What each subscriber's pings of one chunk add to a category, one row per chunk and category.

    Columns: ``day``, ``bs_cat_seq``, ``order`` (sorts like the first of these pings) and its
    ``bs_weight_mul``, ``dwell`` in seconds, ``moves``, and the seconds of the first and last move.

    The pings are shuffled once and leave nothing but sums.  Within a chunk only two things are
    open: the category and weight of the pings ahead of its first hit, and the step from the
    chunk before.  Each chunk's sums are therefore kept apart by category, with the pings ahead
    as a part of their own, and one pass over a subscriber's chunks settles both.
    """
    weights_small = within_rows(weights)
    p = _within_chunks(pings, cells, weights, weights_small, chunk_seconds)
    has_prev = F.coalesce(F.col("_prev.second_of_day"), F.lit(0)) != 0
    moved_at = F.when(has_prev & (F.col("_prev.base_station") != F.col("base_station")), F.col("second_of_day"))
    ping = F.struct("second_of_day", "base_station", "_cat_local", "_lw_carry")
    parts = (p.groupBy(SUBSCRIBER, "_chunk", "day", "_cat_local")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.min("_rn").alias("first"), F.max("_rn").alias("last"),
                  F.min_by(ping, "_rn").alias("opening"), F.max_by(ping, "_rn").alias("closing"),
                  F.sum(F.when(has_prev, F.col("second_of_day") - F.col("_prev.second_of_day")).otherwise(0)).alias("dwell"),
                  F.count(moved_at).alias("moves"), F.min(moved_at).alias("leave"), F.max(moved_at).alias("return")))
    hours = (parts.groupBy(SUBSCRIBER, "_chunk", "day")
             .agg(F.collect_list(F.struct("_cat_local", "first", F.col("opening._lw_carry").alias("weight"),
                                          "dwell", "moves", "leave", "return")).alias("_parts"),
                  F.coalesce(F.sum(F.when(F.col("_cat_local").isNull(), F.col("n"))), F.lit(0)).alias("_n_leading"),
                  F.min_by("opening", "first").alias("_opening"), F.max_by("closing", "last").alias("_closing")))

    by_subscriber = Window.partitionBy(SUBSCRIBER).orderBy("_chunk")
    before = by_subscriber.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.lag(F.struct("day", "_closing")).over(by_subscriber)
    hours = hours.select(
        "*", previous.isNull().alias("_first_chunk"),
        F.when(previous["day"] == F.col("day"), previous["_closing"]).alias("_seed_prev"),
        F.last("_closing._cat_local", ignorenulls=True).over(before).alias("_seed_step"),
        F.col("_closing._lw_carry").alias("_last_lw"))
    hours = _weight_seeds(hours, weights, before, weights_small)

    came = F.coalesce(F.col("_seed_prev.second_of_day"), F.lit(0)) != 0
    second = F.col("_opening.second_of_day")
    parts = hours.select(
        SUBSCRIBER, "day", "_chunk", "_first_chunk", "_seed_step", "_lead_w", "_leading_exit", "_seed_w",
        F.when(came, second - F.col("_seed_prev.second_of_day")).otherwise(0).alias("_step_dwell"),
        F.when(came & (F.col("_seed_prev.base_station") != F.col("_opening.base_station")), second).alias("_step_move"),
        F.inline("_parts"))
    opens, leading = F.col("first") == 1, F.col("_cat_local").isNull()
    step_move = F.when(opens, F.col("_step_move"))
    weight = (F.when(~leading, F.coalesce(F.col("weight"), F.col("_leading_exit"), F.col("_seed_w")))
              .when(F.col("_first_chunk"), _zero_weight())
              .otherwise(F.coalesce(F.col("_lead_w"), F.col("_seed_w"))))
    return parts.select(
        SUBSCRIBER, "day",
        F.coalesce("_cat_local", "_seed_step", F.lit(UNKNOWN_CATEGORY)).cast("int").alias("bs_cat_seq"),
        F.struct("_chunk", "first").alias("order"), weight["w"].alias("bs_weight_mul"),
        (F.col("dwell") + F.when(opens, F.col("_step_dwell")).otherwise(0)).alias("dwell"),
        (F.col("moves") + F.when(step_move.isNotNull(), 1).otherwise(0)).alias("moves"),
        F.least("leave", step_move).alias("leave"), F.greatest("return", step_move).alias("return"))


def ping_steps(pings: DataFrame, calendar: DataFrame,
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Day, day type, second of day, dwell and move flag of every timed ping."""
    s = sequence_pings(pings, chunk_seconds=chunk_seconds)
    return with_day_type(s, calendar).select(
        SUBSCRIBER, "ping_order", "day", "day_type", "second_of_day", "dwell", "moved")


def ping_categories(pings: DataFrame, cells: DataFrame, weights: DataFrame,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Effective place category and weight of every timed ping."""
    s = sequence_pings(pings, cells, weights, chunk_seconds)
    return s.select(SUBSCRIBER, "ping_order", "start_time", "base_station", "sector",
                    "bs_cat_seq", "bs_weight_mul", "defaulted")


def trajectory(pings: DataFrame, subscriber: str | None = None,
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Timed pings in order, numbered per subscriber, for one subscriber or all."""
    if subscriber is not None:
        pings = pings.where(F.col(SUBSCRIBER) == subscriber)
    return sequence_pings(pings, chunk_seconds=chunk_seconds).select(
        SUBSCRIBER, "ping_order", "start_time", "base_station", "sector")
