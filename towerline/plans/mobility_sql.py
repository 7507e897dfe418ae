"""Movement results stated as plain SQL (DuckDB dialect), for checking the jobs."""

from __future__ import annotations

from towerline.plans.tagging_sql import SAMPLE_DAY_TYPE, _category_ctes, _steps_ctes
from towerline.plans.usage_sql import valid_time

STATION_HOURLY_LOAD_SQL = """
SELECT base_station, CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour,
  count(*) AS pings, count(DISTINCT prod_inst_num_first_enc) AS subscribers
FROM pings WHERE start_time IS NOT NULL AND base_station IS NOT NULL GROUP BY 1, 2, 3"""

OD_FLOWS_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)}
SELECT day, prev_station AS from_station, base_station AS to_station, count(*) AS moves,
  count(DISTINCT sub) AS subscribers
FROM steps WHERE moved GROUP BY 1, 2, 3"""

STAY_POINTS_SQL = """
WITH k AS (
  SELECT prod_inst_num_first_enc AS sub, start_time, base_station, sector,
    CAST(start_time AS DATE) AS day
  FROM pings
  WHERE prod_inst_num_first_enc IS NOT NULL AND start_time IS NOT NULL
    AND base_station IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY sub ORDER BY start_time, base_station,
                               sector NULLS FIRST) AS ord FROM k),
f AS (
  SELECT *, lag(base_station) OVER (PARTITION BY sub, day ORDER BY ord) AS prev FROM o),
n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> base_station THEN 1 ELSE 0 END)
    OVER (PARTITION BY sub ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_no
  FROM f)
SELECT sub AS prod_inst_num_first_enc, CAST(stay_no AS BIGINT) AS stay_no,
  any_value(base_station) AS base_station,
  min(start_time) AS stay_start, max(start_time) AS stay_end, count(*) AS pings,
  CAST(date_diff('second', min(start_time), max(start_time)) AS BIGINT) AS seconds
FROM n GROUP BY sub, stay_no"""

HOME_WORK_STATIONS_SQL = """
WITH p AS (
  SELECT prod_inst_num_first_enc AS sub, base_station,
    hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS sod,
    isodow(start_time) AS dow
  FROM pings
  WHERE prod_inst_num_first_enc IS NOT NULL AND start_time IS NOT NULL
    AND base_station IS NOT NULL),
c AS (
  SELECT sub, base_station,
    count(*) FILTER (WHERE sod >= 75600 OR sod < 25200) AS night,
    count(*) FILTER (WHERE dow <= 5 AND sod >= 32400 AND sod < 61200) AS work
  FROM p GROUP BY sub, base_station),
h AS (
  SELECT sub, base_station AS home_station, night AS home_pings FROM c WHERE night > 0
  QUALIFY row_number() OVER (PARTITION BY sub ORDER BY night DESC, base_station) = 1),
w AS (
  SELECT sub, base_station AS work_station, work AS work_pings FROM c WHERE work > 0
  QUALIFY row_number() OVER (PARTITION BY sub ORDER BY work DESC, base_station) = 1),
s AS (SELECT DISTINCT sub FROM c WHERE night > 0 OR work > 0)
SELECT s.sub AS prod_inst_num_first_enc, h.home_station, h.home_pings,
  w.work_station, w.work_pings
FROM s LEFT JOIN h ON s.sub = h.sub LEFT JOIN w ON s.sub = w.sub"""

DUPLICATE_PINGS_SQL = """
WITH n AS (SELECT * FROM pings WHERE prod_inst_num_first_enc IS NOT NULL),
r AS (SELECT prod_inst_num_first_enc, count(*) AS rows FROM n GROUP BY 1),
d AS (SELECT prod_inst_num_first_enc, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM n) GROUP BY 1),
t AS (
  SELECT prod_inst_num_first_enc, count(*) AS tie_seconds FROM (
    SELECT prod_inst_num_first_enc, start_time FROM n
    WHERE start_time IS NOT NULL AND base_station IS NOT NULL
    GROUP BY 1, 2 HAVING count(DISTINCT base_station) >= 2)
  GROUP BY 1)
SELECT r.prod_inst_num_first_enc, r.rows, r.rows - d.distinct_rows AS repeated_rows,
  coalesce(t.tie_seconds, 0) AS tie_seconds
FROM r JOIN d USING (prod_inst_num_first_enc) LEFT JOIN t USING (prod_inst_num_first_enc)
WHERE r.rows - d.distinct_rows > 0 OR coalesce(t.tie_seconds, 0) > 0"""

PING_VOLUME_OUTLIERS_SQL = """
WITH d AS (
  SELECT prod_inst_num_first_enc, CAST(start_time AS DATE) AS day, count(*) AS pings
  FROM pings WHERE prod_inst_num_first_enc IS NOT NULL AND start_time IS NOT NULL
  GROUP BY 1, 2),
s AS (
  SELECT *, count(*) OVER w AS days, avg(pings) OVER w AS mean_pings,
    stddev_pop(pings) OVER w AS sd_pings
  FROM d WINDOW w AS (PARTITION BY prod_inst_num_first_enc))
SELECT prod_inst_num_first_enc, day, pings, mean_pings, sd_pings
FROM s WHERE days >= 5 AND pings > mean_pings + 3 * sd_pings"""

STATION_POSITIONS_CTE = """
positions AS (
  SELECT bsid AS base_station, avg(longitude) AS lon, avg(latitude) AS lat
  FROM cell_positions
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)
  GROUP BY bsid)"""


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))")


RADIUS_OF_GYRATION_SQL = f"""WITH {STATION_POSITIONS_CTE},
p AS (
  SELECT x.prod_inst_num_first_enc AS sub, q.lon, q.lat FROM pings x
  JOIN positions q ON x.base_station = q.base_station
  WHERE x.prod_inst_num_first_enc IS NOT NULL AND x.start_time IS NOT NULL),
c AS (SELECT sub, count(*) AS pings, avg(lon) AS clon, avg(lat) AS clat FROM p GROUP BY sub)
SELECT c.sub AS prod_inst_num_first_enc, c.pings, c.clon AS centroid_lon, c.clat AS centroid_lat,
  sqrt(avg(pow({_km('p.lat', 'p.lon', 'c.clat', 'c.clon')}, 2))) AS radius_km
FROM p JOIN c USING (sub) GROUP BY c.sub, c.pings, c.clon, c.clat"""

DAILY_TRAVEL_DISTANCE_SQL = f"""WITH {STATION_POSITIONS_CTE},
k AS (
  SELECT x.prod_inst_num_first_enc AS sub, x.start_time, x.base_station, x.sector,
    CAST(x.start_time AS DATE) AS day, q.lon, q.lat
  FROM pings x JOIN positions q ON x.base_station = q.base_station
  WHERE x.prod_inst_num_first_enc IS NOT NULL AND x.start_time IS NOT NULL),
o AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon FROM k
  WINDOW w AS (PARTITION BY sub, day ORDER BY start_time, base_station, sector NULLS FIRST))
SELECT sub AS prod_inst_num_first_enc, day, count(*) AS positioned_pings,
  sum(coalesce({_km('plat', 'plon', 'lat', 'lon')}, 0.0)) AS km
FROM o GROUP BY sub, day"""

TRAFFIC_BY_PLACE_CATEGORY_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)},{_category_ctes()},
at_time AS (
  SELECT sub, start_time, (list(cat ORDER BY ping_order DESC))[1] AS cat
  FROM tagged GROUP BY sub, start_time),
u AS (
  SELECT mdn, download_bytes, upload_bytes, {valid_time('starttime')} AS ts FROM userflow),
r AS (SELECT * FROM u WHERE mdn IS NOT NULL AND ts IS NOT NULL),
j AS (
  SELECT r.*, a.cat FROM r ASOF LEFT JOIN at_time a ON r.mdn = a.sub AND r.ts >= a.start_time)
SELECT CAST(cat AS INTEGER) AS bs_cat_seq, count(*) AS records, count(DISTINCT mdn) AS subscribers,
  CAST(coalesce(sum(download_bytes), 0) AS BIGINT) AS download_bytes,
  CAST(coalesce(sum(upload_bytes), 0) AS BIGINT) AS upload_bytes
FROM j GROUP BY cat"""

CATEGORY_FLOW_MATRIX_SQL = f"""WITH {_steps_ctes("pings", SAMPLE_DAY_TYPE)},{_category_ctes()},
flows AS (
  SELECT *, lag(cat) OVER (PARTITION BY sub, day ORDER BY ping_order) AS prev_cat FROM tagged)
SELECT day, CAST(prev_cat AS INTEGER) AS from_category, CAST(cat AS INTEGER) AS to_category,
  count(*) AS moves, count(DISTINCT sub) AS subscribers
FROM flows WHERE moved GROUP BY 1, 2, 3"""

COMMUTE_FLOWS_SQL = f"""WITH {STATION_POSITIONS_CTE},
hw AS ({HOME_WORK_STATIONS_SQL})
SELECT home_station, work_station, count(*) AS subscribers,
  round(any_value({_km('h.lat', 'h.lon', 'w.lat', 'w.lon')}), 3) AS km
FROM hw LEFT JOIN positions h ON home_station = h.base_station LEFT JOIN positions w ON work_station = w.base_station
WHERE home_station IS NOT NULL AND work_station IS NOT NULL GROUP BY home_station, work_station"""
