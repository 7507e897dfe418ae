"""Usage and profile results stated as plain SQL (DuckDB dialect), for checking the jobs."""

from __future__ import annotations

from towerline.plans.tagging_sql import MOBILITY_TAGS_SQL


def valid_time(column: str) -> str:
    """SQL for a ``yyyy-MM-dd HH:mm:ss`` (or ``T``) text parsed to a timestamp, else null."""
    return (f"CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime(replace({column}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


USAGE_ROLLUP_SQL = """
SELECT mdn, starttime, endtime, destinationurl, url_type, host, site, count(*) AS records,
  CAST(sum(download_bytes) AS BIGINT) AS download_bytes,
  CAST(sum(upload_bytes) AS BIGINT) AS upload_bytes
FROM userflow GROUP BY mdn, starttime, endtime, destinationurl, url_type, host, site"""

COHORT_JOIN_SQL = """
SELECT u.* FROM userflow u JOIN cohort c ON u.mdn = c.dev_no"""

MANIFEST_CTE = """
trimmed AS (
  SELECT line_no, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '/') AS seg
  FROM manifest_lines),
checked AS (
  SELECT line_no, seg,
    coalesce(len(seg) = 2 AND contains(seg[1], '=') AND contains(seg[2], '=')
      AND regexp_extract(seg[1], '^[^=]*=(.*)$', 1) <> ''
      AND regexp_extract(seg[2], '^[^=]*=(.*)$', 1) <> '', false) AS valid
  FROM trimmed),
parsed AS (
  SELECT line_no,
    CASE WHEN valid THEN regexp_extract(seg[1], '^[^=]*=(.*)$', 1) END AS datelabel,
    CASE WHEN valid THEN regexp_extract(seg[2], '^[^=]*=(.*)$', 1) END AS loadstamp,
    valid
  FROM checked),
manifest AS (
  SELECT *, valid AND row_number() OVER (PARTITION BY valid, datelabel, loadstamp
                                         ORDER BY line_no) > 1 AS repeated
  FROM parsed),
pairs AS (SELECT DISTINCT datelabel, loadstamp FROM manifest WHERE valid)"""

PARTITION_MANIFEST_SQL = f"""WITH {MANIFEST_CTE}
SELECT line_no, datelabel, loadstamp, valid, repeated FROM manifest"""

PARTITION_SCAN_SQL = f"""WITH {MANIFEST_CTE}
SELECT u.* FROM userflow u
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.datelabel = u.datelabel AND p.loadstamp = u.loadstamp)"""

EXTRACT_COHORT_USAGE_SQL = f"""WITH {MANIFEST_CTE}
SELECT u.datelabel, u.loadstamp, u.mdn, u.starttime, u.endtime, u.destinationurl, u.url_type,
  u.host, u.site, CAST(sum(u.download_bytes) AS BIGINT) AS download_bytes,
  CAST(sum(u.upload_bytes) AS BIGINT) AS upload_bytes
FROM userflow u
JOIN pairs p ON p.datelabel = u.datelabel AND p.loadstamp = u.loadstamp
JOIN cohort c ON u.mdn = c.dev_no
GROUP BY u.datelabel, u.loadstamp, u.mdn, u.starttime, u.endtime, u.destinationurl,
  u.url_type, u.host, u.site"""

SUBSCRIBER_DAILY_TRAFFIC_SQL = f"""
WITH v AS (SELECT *, {valid_time('starttime')} AS ts FROM userflow)
SELECT mdn, CAST(ts AS DATE) AS day, count(*) AS records,
  CAST(coalesce(sum(download_bytes), 0) AS BIGINT) AS download_bytes,
  CAST(coalesce(sum(upload_bytes), 0) AS BIGINT) AS upload_bytes,
  count(DISTINCT site) AS sites
FROM v WHERE mdn IS NOT NULL AND ts IS NOT NULL GROUP BY mdn, CAST(ts AS DATE)"""

SITE_TRAFFIC_DAILY_SQL = """
SELECT datelabel, lower(regexp_replace(host, '^\\s+|\\s+$', '', 'g')) AS host_key,
  count(*) AS records, count(DISTINCT mdn) AS subscribers,
  CAST(coalesce(sum(download_bytes), 0) AS BIGINT) AS download_bytes,
  CAST(coalesce(sum(upload_bytes), 0) AS BIGINT) AS upload_bytes
FROM userflow WHERE host IS NOT NULL GROUP BY 1, 2"""

TOP_SITES_PER_SUBSCRIBER_SQL = """
WITH s AS (
  SELECT mdn, site, CAST(coalesce(sum(download_bytes), 0) AS BIGINT) AS download_bytes
  FROM userflow WHERE mdn IS NOT NULL AND site IS NOT NULL GROUP BY mdn, site),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY mdn ORDER BY download_bytes DESC, site)
                     AS INTEGER) AS site_rank FROM s)
SELECT mdn, site_rank, site, download_bytes FROM r WHERE site_rank <= 3"""

USAGE_SESSIONS_SQL = f"""
WITH v AS (
  SELECT mdn, {valid_time('starttime')} AS s, {valid_time('endtime')} AS e, download_bytes
  FROM userflow),
k AS (
  SELECT *, row_number() OVER (PARTITION BY mdn ORDER BY s, e) AS ord FROM v
  WHERE mdn IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e >= s),
o AS (
  SELECT *, max(e) OVER (PARTITION BY mdn ORDER BY ord
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM k),
n AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end + INTERVAL 1800 SECOND
                     THEN 1 ELSE 0 END)
    OVER (PARTITION BY mdn ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT mdn, CAST(min(s) AS TIMESTAMP) AS session_start, CAST(max(e) AS TIMESTAMP) AS session_end,
  count(*) AS records, CAST(coalesce(sum(download_bytes), 0) AS BIGINT) AS download_bytes
FROM n GROUP BY mdn, sid"""

USAGE_DEDUPE_SQL = """
SELECT mdn, starttime, endtime, destinationurl, url_type, host, site, download_bytes,
  upload_bytes, datelabel, loadstamp, count(*) AS copies
FROM userflow GROUP BY ALL"""

LATE_USAGE_ROWS_SQL = f"""
WITH v AS (
  SELECT datelabel, loadstamp,
    date_diff('day', CAST({valid_time('starttime')} AS DATE),
              CAST(try_strptime(datelabel, '%Y%m%d') AS DATE)) AS lag_days
  FROM userflow)
SELECT datelabel, loadstamp, count(*) AS rows,
  count(*) FILTER (WHERE lag_days > 0) AS late_rows,
  CAST(coalesce(max(lag_days) FILTER (WHERE lag_days > 0), 0) AS INTEGER) AS max_days_late
FROM v GROUP BY datelabel, loadstamp"""

USAGE_QUALITY_REPORT_SQL = f"""
WITH v AS (
  SELECT *, {valid_time('starttime')} AS s, {valid_time('endtime')} AS e FROM userflow),
d AS (
  SELECT datelabel, loadstamp, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM userflow) GROUP BY datelabel, loadstamp)
SELECT v.datelabel, v.loadstamp, count(*) AS rows,
  count(*) FILTER (WHERE mdn IS NULL) AS null_mdn,
  count(*) FILTER (WHERE host IS NULL) AS null_host,
  count(*) FILTER (WHERE site IS NULL) AS null_site,
  count(*) FILTER (WHERE destinationurl IS NULL) AS null_url,
  count(*) FILTER (WHERE download_bytes IS NULL) AS null_bytes,
  count(*) - any_value(d.distinct_rows) AS repeated_rows,
  count(*) FILTER (WHERE s IS NULL OR e IS NULL) AS bad_time,
  count(*) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL AND e < s) AS inverted
FROM v JOIN d ON v.datelabel = d.datelabel AND v.loadstamp = d.loadstamp
GROUP BY v.datelabel, v.loadstamp"""

HOURLY_URL_TYPE_MIX_SQL = f"""
WITH v AS (SELECT url_type, download_bytes, {valid_time('starttime')} AS ts FROM userflow),
g AS (
  SELECT CAST(hour(ts) AS INTEGER) AS hour, url_type, count(*) AS records,
    CAST(coalesce(sum(download_bytes), 0) AS BIGINT) AS download_bytes
  FROM v WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT hour, url_type, records, download_bytes,
  records / sum(records) OVER (PARTITION BY hour) AS share
FROM g"""

COHORT_COVERAGE_SQL = """
WITH ids AS (
  SELECT dev_no, count(*) AS listed FROM cohort WHERE dev_no IS NOT NULL GROUP BY dev_no)
SELECT dev_no, listed,
  (SELECT count(*) FROM userflow u WHERE u.mdn = ids.dev_no) AS usage_rows,
  (SELECT count(*) FROM pings p WHERE p.prod_inst_num_first_enc = ids.dev_no) AS ping_rows,
  EXISTS (SELECT 1 FROM profiles f WHERE f.subscriber_hash = ids.dev_no) AS profiled
FROM ids"""

VALID_PROFILES_CTE = """
valid AS (
  SELECT subscriber_hash, gender, band,
    CASE WHEN linked_hash <> 'NULL' THEN linked_hash END AS linked_hash
  FROM profiles
  WHERE coalesce(regexp_full_match(subscriber_hash, '[0-9a-f]{64}'), false)
    AND gender IN ('男', '女') AND band BETWEEN 1 AND 7
    AND coalesce(regexp_full_match(linked_hash, '[0-9a-f]{40}') OR linked_hash = 'NULL', false)),
gender_mode AS (
  SELECT subscriber_hash, gender FROM (
    SELECT subscriber_hash, gender, count(*) AS n FROM valid GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY subscriber_hash ORDER BY n DESC, gender) = 1),
band_mode AS (
  SELECT subscriber_hash, band FROM (
    SELECT subscriber_hash, band, count(*) AS n FROM valid GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY subscriber_hash ORDER BY n DESC, band) = 1),
labels AS (SELECT * FROM gender_mode JOIN band_mode USING (subscriber_hash))"""

CONFORM_PROFILES_SQL = f"""WITH {VALID_PROFILES_CTE}
SELECT subscriber_hash, gender, band, linked_hash FROM valid"""

PROFILE_CONFLICTS_SQL = f"""WITH {VALID_PROFILES_CTE}
SELECT subscriber_hash, count(*) AS rows, list_sort(list(DISTINCT gender)) AS genders,
  list_sort(list(DISTINCT band)) AS bands
FROM valid GROUP BY subscriber_hash
HAVING count(DISTINCT gender) > 1 OR count(DISTINCT band) > 1"""

PROFILE_SUMMARY_SQL = f"""WITH {VALID_PROFILES_CTE},
per_sub AS (
  SELECT subscriber_hash, count(*) AS r, count(linked_hash) AS l FROM valid GROUP BY ALL)
SELECT gender, band, count(*) AS subscribers, CAST(sum(r) AS BIGINT) AS rows,
  CAST(sum(l) AS BIGINT) AS linked
FROM labels JOIN per_sub USING (subscriber_hash) GROUP BY gender, band"""

USAGE_BY_PROFILE_SQL = f"""WITH {VALID_PROFILES_CTE}
SELECT l.gender, l.band, count(DISTINCT u.mdn) AS subscribers, count(*) AS records,
  CAST(coalesce(sum(download_bytes), 0) AS BIGINT) AS download_bytes,
  CAST(coalesce(sum(upload_bytes), 0) AS BIGINT) AS upload_bytes
FROM userflow u JOIN labels l ON u.mdn = l.subscriber_hash GROUP BY l.gender, l.band"""

TAGS_BY_PROFILE_SQL = f"""WITH {VALID_PROFILES_CTE},
tags AS ({MOBILITY_TAGS_SQL})
SELECT l.gender, l.band, count(*) AS subscribers,
  avg(wday_out_time) AS mean_wday_out, avg(wday_in_time) AS mean_wday_in,
  avg(eday_out_time) AS mean_eday_out, avg(eday_in_time) AS mean_eday_in
FROM tags t JOIN labels l ON t.mdn = l.subscriber_hash
WHERE t.mdn IS NOT NULL GROUP BY l.gender, l.band"""

SUBSCRIBER_FEATURES_SQL = f"""WITH {VALID_PROFILES_CTE},
tags AS ({MOBILITY_TAGS_SQL}),
traffic AS (
  SELECT mdn, count(*) AS records, count(DISTINCT CAST({valid_time('starttime')} AS DATE)) AS active_days,
    count(DISTINCT site) AS sites, sum(download_bytes) AS download_bytes, sum(upload_bytes) AS upload_bytes
  FROM userflow WHERE mdn IS NOT NULL GROUP BY mdn),
ids AS (SELECT mdn FROM tags WHERE mdn IS NOT NULL UNION SELECT mdn FROM traffic UNION SELECT subscriber_hash FROM labels)
SELECT i.mdn AS subscriber, wday_out_time, wday_in_time, eday_out_time, eday_in_time, wd_move_loc, we_move_loc,
  coalesce(records, 0) AS records, coalesce(active_days, 0) AS active_days, coalesce(sites, 0) AS sites,
  CAST(coalesce(download_bytes, 0) AS BIGINT) AS download_bytes, CAST(coalesce(upload_bytes, 0) AS BIGINT) AS upload_bytes,
  gender, band
FROM ids i LEFT JOIN tags t ON i.mdn = t.mdn LEFT JOIN traffic u ON i.mdn = u.mdn LEFT JOIN labels l ON i.mdn = l.subscriber_hash"""

CLEAN_USAGE_SQL = f"""
WITH v AS (SELECT *, {valid_time('starttime')} AS s, {valid_time('endtime')} AS e FROM userflow)
SELECT DISTINCT CAST(s AS DATE) AS day, mdn, CAST(s AS TIMESTAMP) AS starttime, CAST(e AS TIMESTAMP) AS endtime,
  destinationurl, url_type, lower(regexp_replace(host, '^\\s+|\\s+$', '', 'g')) AS host, site, download_bytes, upload_bytes
FROM v WHERE mdn IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e >= s"""

PROFILE_REJECTS_SQL = """
WITH r AS (
  SELECT *, CASE
      WHEN NOT coalesce(regexp_full_match(subscriber_hash, '[0-9a-f]{64}'), false) THEN 'subscriber_hash'
      WHEN NOT coalesce(gender IN ('男', '女'), false) THEN 'gender'
      WHEN NOT coalesce(band BETWEEN 1 AND 7, false) THEN 'band'
      WHEN NOT coalesce(regexp_full_match(linked_hash, '[0-9a-f]{40}') OR linked_hash = 'NULL', false)
        THEN 'linked_hash'
    END AS failed_rule
  FROM profiles)
SELECT * FROM r WHERE failed_rule IS NOT NULL"""

MANIFEST_REJECTS_SQL = f"""WITH {MANIFEST_CTE}
SELECT m.line_no, l.line FROM manifest m JOIN manifest_lines l USING (line_no) WHERE NOT m.valid"""


LOAD_GAPS_SQL = """
WITH s AS (
  SELECT strftime(d, '%Y%m%d') AS datelabel, loadstamp
  FROM generate_series(DATE '2016-07-01', DATE '2016-07-31', INTERVAL 1 DAY) g(d),
    (VALUES ('01'), ('02'), ('03'), ('04')) l(loadstamp)),
c AS (
  SELECT *, (SELECT count(*) FROM userflow u WHERE u.datelabel = s.datelabel AND u.loadstamp = s.loadstamp) AS usage_rows,
    (SELECT count(*) FROM pings p WHERE p.datelabel = s.datelabel AND p.loadstamp = s.loadstamp) AS ping_rows FROM s)
SELECT *, usage_rows = 0 OR ping_rows = 0 AS gap FROM c"""

SITE_AUDIENCE_SQL = f"""WITH {VALID_PROFILES_CTE},
v AS (SELECT DISTINCT site, mdn, gender, band FROM userflow u JOIN labels l ON u.mdn = l.subscriber_hash
  WHERE site IS NOT NULL),
a AS (SELECT gender, band, count(DISTINCT mdn) / (SELECT count(DISTINCT mdn) FROM v) AS usual FROM v GROUP BY ALL),
g AS (SELECT site, gender, band, count(*) AS subscribers FROM v GROUP BY ALL),
s AS (SELECT *, subscribers / sum(subscribers) OVER (PARTITION BY site) AS share FROM g)
SELECT s.*, share / usual AS affinity FROM s JOIN a USING (gender, band)"""
