"""The tagging rules stated as plain SQL, for checking the Spark jobs.

The SQL orders each subscriber's whole history with ordinary window
functions; the Spark jobs compute the same results chunk by chunk.  Tests
run both over the same tables and compare.  The statements use DuckDB's
dialect and read tables registered under their own names.
"""

from __future__ import annotations

# Day types of the four sampled days: workdays 0, rest days 1, others 2.
SAMPLE_DAY_TYPE = """CASE WHEN day IN (DATE '2016-07-26', DATE '2016-07-28') THEN 0
         WHEN day IN (DATE '2016-07-30', DATE '2016-07-31') THEN 1 ELSE 2 END"""

# Day types of July 2016 by weekday: Monday to Friday 0, weekends 1, other months 2.
WEEKDAY_DAY_TYPE = """CASE WHEN day < DATE '2016-07-01' OR day > DATE '2016-07-31' THEN 2
         WHEN isodow(day) <= 5 THEN 0 ELSE 1 END"""


def _steps_ctes(source: str, day_type: str) -> str:
    return f"""
timed AS (
  SELECT prod_inst_num_first_enc AS sub, start_time, base_station, sector
  FROM {source}
  WHERE prod_inst_num_first_enc IS NOT NULL AND start_time IS NOT NULL),
ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY sub ORDER BY start_time,
                       base_station NULLS FIRST, sector NULLS FIRST) AS ping_order,
    CAST(start_time AS DATE) AS day,
    hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS sod
  FROM timed),
stepped AS (
  SELECT *,
    coalesce(lag(sod) OVER (PARTITION BY sub, day ORDER BY ping_order), 0) AS prev_sod,
    lag(base_station) OVER (PARTITION BY sub, day ORDER BY ping_order) AS prev_station,
    {day_type} AS day_type
  FROM ordered),
steps AS (
  SELECT *,
    CASE WHEN prev_sod <> 0 THEN sod - prev_sod ELSE 0 END AS dwell,
    (prev_sod <> 0 AND coalesce(prev_station <> base_station, false)) AS moved
  FROM stepped),
daily AS (
  SELECT sub, day, any_value(day_type) AS day_type,
    coalesce(min(CASE WHEN moved THEN sod END), 0) AS leave_sec,
    coalesce(max(CASE WHEN moved THEN sod END), 0) AS return_sec,
    count(*) FILTER (WHERE moved) AS moves
  FROM steps GROUP BY sub, day),
daily_moves AS (
  SELECT *, day = max(day) OVER (PARTITION BY sub) AS last_day FROM daily),
sums AS (
  SELECT sub,
    count(*) FILTER (WHERE day_type = 0 AND (moves > 0 OR last_day)) AS wday_days,
    count(*) FILTER (WHERE day_type = 1 AND (moves > 0 OR last_day)) AS eday_days,
    coalesce(sum(leave_sec) FILTER (WHERE day_type = 0), 0) AS wo,
    coalesce(sum(return_sec) FILTER (WHERE day_type = 0), 0) AS wi,
    coalesce(sum(leave_sec) FILTER (WHERE day_type = 1), 0) AS eo,
    coalesce(sum(return_sec) FILTER (WHERE day_type = 1), 0) AS ei
  FROM daily_moves GROUP BY sub),
averages AS (
  SELECT sub, wday_days, eday_days,
    CAST((2 * wo + greatest(wday_days, 1)) // (2 * greatest(wday_days, 1)) AS BIGINT) AS wday_out_time,
    CAST((2 * wi + greatest(wday_days, 1)) // (2 * greatest(wday_days, 1)) AS BIGINT) AS wday_in_time,
    CAST((2 * eo + greatest(eday_days, 1)) // (2 * greatest(eday_days, 1)) AS BIGINT) AS eday_out_time,
    CAST((2 * ei + greatest(eday_days, 1)) // (2 * greatest(eday_days, 1)) AS BIGINT) AS eday_in_time
  FROM sums)"""


def _category_ctes() -> str:
    return """
exact_cells AS (
  SELECT bs_id, right(bs_sector, 1) AS code, bs_seq, bs_cat_seq FROM cell_catalog
  QUALIFY row_number() OVER (PARTITION BY bs_id, right(bs_sector, 1) ORDER BY bs_seq) = 1),
station_cells AS (
  SELECT bs_id, bs_seq, bs_cat_seq FROM cell_catalog
  QUALIFY row_number() OVER (PARTITION BY bs_id ORDER BY bs_seq) = 1),
resolved AS (
  SELECT s.*, e.bs_id IS NOT NULL AS exact_hit,
    (e.bs_id IS NOT NULL OR f.bs_id IS NOT NULL) AS hit,
    CASE WHEN e.bs_id IS NOT NULL THEN e.bs_cat_seq ELSE f.bs_cat_seq END AS matched
  FROM steps s
  LEFT JOIN exact_cells e ON s.base_station = e.bs_id AND s.sector = e.code
  LEFT JOIN station_cells f ON s.base_station = f.bs_id),
categorised AS (
  SELECT *,
    coalesce(last_value(CASE WHEN hit THEN coalesce(matched, 15) END IGNORE NULLS)
      OVER (PARTITION BY sub ORDER BY ping_order
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 15) AS cat,
    (hit AND matched IS NULL) OR (NOT hit AND ping_order = 1) AS defaulted
  FROM resolved),
weight_steps AS (
  SELECT c.*,
    CASE WHEN defaulted THEN {'w': CAST(0 AS BIGINT)}
         WHEN w.bs_cat_seq IS NOT NULL THEN {'w': w.bs_weight_mul} END AS wstep
  FROM categorised c LEFT JOIN category_weights w ON c.cat = w.bs_cat_seq),
tagged AS (
  SELECT *,
    (last_value(wstep IGNORE NULLS) OVER (PARTITION BY sub ORDER BY ping_order
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).w AS weight
  FROM weight_steps),
daily_dwell AS (
  SELECT sub, day, cat, any_value(day_type) AS day_type,
    CAST(sum(dwell) AS BIGINT) AS time_sum,
    first(weight ORDER BY ping_order) AS weight
  FROM tagged GROUP BY sub, day, cat),
category_dwell AS (
  SELECT sub, day_type, cat, CAST(sum(time_sum) AS BIGINT) AS total_sec,
    CAST(count(DISTINCT day) AS INTEGER) AS days, min(weight) AS weight
  FROM daily_dwell WHERE day_type IN (0, 1) GROUP BY sub, day_type, cat),
levels AS (
  SELECT *, CAST(least(9, greatest(1,
    (2 * total_sec + days * 8640) // (2 * days * 8640))) AS INTEGER) AS level
  FROM category_dwell),
signatures AS (
  SELECT sub, day_type,
    CASE WHEN count(weight) = count(*) THEN CAST(sum(level * weight) AS BIGINT) END AS signature
  FROM levels GROUP BY sub, day_type)"""


def _tags_sql(source: str, day_type: str) -> str:
    return f"""WITH {_steps_ctes(source, day_type)},{_category_ctes()},
subscribers AS (SELECT DISTINCT prod_inst_num_first_enc AS sub FROM {source})
SELECT s.sub AS mdn,
  coalesce(a.wday_out_time, 0) AS wday_out_time, coalesce(a.wday_in_time, 0) AS wday_in_time,
  coalesce(a.eday_out_time, 0) AS eday_out_time, coalesce(a.eday_in_time, 0) AS eday_in_time,
  CASE WHEN g0.sub IS NULL THEN 0 ELSE g0.signature END AS wd_move_loc,
  CASE WHEN g1.sub IS NULL THEN 0 ELSE g1.signature END AS we_move_loc
FROM subscribers s
LEFT JOIN averages a ON s.sub = a.sub
LEFT JOIN signatures g0 ON s.sub = g0.sub AND g0.day_type = 0
LEFT JOIN signatures g1 ON s.sub = g1.sub AND g1.day_type = 1"""


MOBILITY_TAGS_SQL = _tags_sql("pings", SAMPLE_DAY_TYPE)
MOBILITY_TAGS_GUESS_SQL = _tags_sql("guess_pings", SAMPLE_DAY_TYPE)
MOBILITY_TAGS_FULL_MONTH_SQL = _tags_sql("pings", WEEKDAY_DAY_TYPE)

PING_STEPS_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)}
SELECT sub AS prod_inst_num_first_enc, ping_order, day, day_type,
  CAST(sod AS BIGINT) AS second_of_day, CAST(dwell AS BIGINT) AS dwell, moved
FROM steps"""

DAILY_LEAVE_RETURN_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)}
SELECT sub AS prod_inst_num_first_enc, day, day_type, CAST(leave_sec AS BIGINT) AS leave_sec,
  CAST(return_sec AS BIGINT) AS return_sec, CAST(moves AS INTEGER) AS moves, last_day
FROM daily_moves"""

AVERAGE_LEAVE_RETURN_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)}
SELECT sub AS prod_inst_num_first_enc, wday_out_time, wday_in_time, eday_out_time,
  eday_in_time, CAST(wday_days AS INTEGER) AS wday_days, CAST(eday_days AS INTEGER) AS eday_days
FROM averages"""

PING_CATEGORIES_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)},{_category_ctes()}
SELECT sub AS prod_inst_num_first_enc, ping_order, start_time, base_station, sector,
  CAST(cat AS INTEGER) AS bs_cat_seq, weight AS bs_weight_mul, defaulted
FROM tagged"""

DAILY_DWELL_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)},{_category_ctes()}
SELECT sub AS prod_inst_num_first_enc, day, CAST(cat AS INTEGER) AS bs_cat_seq, day_type,
  time_sum, weight AS bs_weight_mul
FROM daily_dwell"""

CATEGORY_DWELL_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)},{_category_ctes()}
SELECT sub AS prod_inst_num_first_enc, day_type, CAST(cat AS INTEGER) AS bs_cat_seq,
  total_sec, days, weight, level
FROM levels"""

LOCATION_SIGNATURE_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)},{_category_ctes()}
SELECT sub AS prod_inst_num_first_enc, day_type, signature FROM signatures"""

CATEGORY_TIME_SHARE_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)},{_category_ctes()}
SELECT sub AS prod_inst_num_first_enc, day_type, CAST(cat AS INTEGER) AS bs_cat_seq, total_sec,
  CASE WHEN sum(total_sec) OVER (PARTITION BY sub, day_type) <> 0
       THEN total_sec / sum(total_sec) OVER (PARTITION BY sub, day_type) END AS share
FROM levels"""

TAGGING_MATCH_REPORT_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)},{_category_ctes()}
SELECT
  (SELECT count(*) FROM pings WHERE start_time IS NULL) AS null_time_pings,
  (SELECT count(*) FROM tagged WHERE exact_hit) AS exact_pings,
  (SELECT count(*) FROM tagged WHERE hit AND NOT exact_hit) AS fallback_pings,
  (SELECT count(*) FROM tagged WHERE NOT hit) AS unmatched_pings,
  (SELECT count(*) FROM tagged WHERE defaulted) AS defaulted_pings,
  (SELECT count(*) FROM tagged WHERE weight IS NULL) AS null_weight_pings,
  (SELECT count(*) FROM tagged WHERE moved) AS moves,
  (SELECT count(*) FROM daily_moves
   WHERE last_day AND day_type IN (0, 1) AND moves = 0) AS sampled_last_days"""

CELL_RESOLUTION_SQL = """WITH
exact_cells AS (
  SELECT bs_id, right(bs_sector, 1) AS code, bs_seq, bs_cat_seq FROM cell_catalog
  QUALIFY row_number() OVER (PARTITION BY bs_id, right(bs_sector, 1) ORDER BY bs_seq) = 1),
station_cells AS (
  SELECT bs_id, bs_seq, bs_cat_seq FROM cell_catalog
  QUALIFY row_number() OVER (PARTITION BY bs_id ORDER BY bs_seq) = 1)
SELECT p.prod_inst_num_first_enc, p.start_time, p.base_station, p.sector,
  e.bs_id IS NOT NULL AS exact,
  (e.bs_id IS NOT NULL OR f.bs_id IS NOT NULL) AS hit,
  CASE WHEN e.bs_id IS NOT NULL THEN e.bs_seq ELSE f.bs_seq END AS bs_seq,
  CASE WHEN e.bs_id IS NOT NULL THEN e.bs_cat_seq ELSE f.bs_cat_seq END AS matched_cat_seq
FROM pings p
LEFT JOIN exact_cells e ON p.base_station = e.bs_id AND p.sector = e.code
LEFT JOIN station_cells f ON p.base_station = f.bs_id"""

DISTINCT_SUBSCRIBERS_SQL = """
SELECT prod_inst_num_first_enc, count(*) AS pings, count(start_time) AS timed_pings,
  min(start_time) AS first_time, max(start_time) AS last_time
FROM pings GROUP BY prod_inst_num_first_enc"""

CATALOG_CONFLICTS_SQL = """
SELECT bs_id, right(bs_sector, 1) AS sector_code, count(*) AS cells,
  min(bs_seq) AS chosen_bs_seq, (list(bs_cat_seq ORDER BY bs_seq))[1] AS chosen_cat_seq,
  list_sort(list_distinct(list(bs_cat_seq) FILTER (WHERE bs_cat_seq IS NOT NULL))) AS categories,
  len(list_distinct(list(bs_cat_seq) FILTER (WHERE bs_cat_seq IS NOT NULL))) > 1 AS conflicting
FROM cell_catalog GROUP BY bs_id, right(bs_sector, 1) HAVING count(*) >= 2"""

UNKNOWN_STATION_REPORT_SQL = """
SELECT base_station, count(*) AS pings, count(DISTINCT prod_inst_num_first_enc) AS subscribers,
  min(start_time) AS first_seen, max(start_time) AS last_seen
FROM pings
WHERE base_station IS NOT NULL
  AND base_station NOT IN (SELECT bs_id FROM cell_catalog)
GROUP BY base_station"""

TAG_STABILITY_SQL = f"""
WITH early AS ({_tags_sql("(SELECT * FROM pings WHERE datelabel <= '20160728')", SAMPLE_DAY_TYPE)}),
full_month AS ({MOBILITY_TAGS_SQL})
SELECT f.mdn,
  abs(f.wday_out_time - e.wday_out_time) AS wday_out_shift,
  abs(f.wday_in_time - e.wday_in_time) AS wday_in_shift,
  abs(f.eday_out_time - e.eday_out_time) AS eday_out_shift,
  abs(f.eday_in_time - e.eday_in_time) AS eday_in_shift,
  f.wd_move_loc IS DISTINCT FROM e.wd_move_loc AS wd_move_loc_changed,
  f.we_move_loc IS DISTINCT FROM e.we_move_loc AS we_move_loc_changed
FROM full_month f JOIN early e ON f.mdn IS NOT DISTINCT FROM e.mdn"""
