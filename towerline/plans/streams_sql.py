"""Final results of the streaming jobs stated as plain SQL (DuckDB dialect)."""

from __future__ import annotations

from towerline.plans.tagging_sql import DAILY_LEAVE_RETURN_SQL

STREAMING_COHORT_USAGE_SQL = """
SELECT u.datelabel, u.loadstamp, u.mdn, u.starttime, u.endtime, u.destinationurl, u.url_type,
  u.host, u.site, CAST(sum(u.download_bytes) AS BIGINT) AS download_bytes,
  CAST(sum(u.upload_bytes) AS BIGINT) AS upload_bytes
FROM userflow u JOIN cohort c ON u.mdn = c.dev_no
GROUP BY u.datelabel, u.loadstamp, u.mdn, u.starttime, u.endtime, u.destinationurl,
  u.url_type, u.host, u.site"""

STREAMING_STATION_COUNTS_SQL = """
SELECT base_station, CAST(start_time AS DATE) AS day, count(*) AS pings,
  count(DISTINCT prod_inst_num_first_enc) AS subscribers
FROM pings
WHERE start_time IS NOT NULL AND base_station IS NOT NULL
  AND NOT coalesce(date_diff('day', CAST(start_time AS DATE),
                             CAST(try_strptime(datelabel, '%Y%m%d') AS DATE)) > 1, false)
GROUP BY 1, 2"""

STREAMING_PING_DEDUPE_SQL = "SELECT DISTINCT * FROM pings"

STREAMING_DAILY_MOVES_SQL = DAILY_LEAVE_RETURN_SQL
