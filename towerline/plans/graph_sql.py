"""Co-located pairs stated as plain SQL (DuckDB dialect), for checking the job."""

COLOCATED_PAIRS_SQL = """
WITH m AS (
  SELECT DISTINCT base_station, date_trunc('hour', start_time) AS slot,
    prod_inst_num_first_enc AS sub
  FROM pings WHERE prod_inst_num_first_enc IS NOT NULL AND start_time IS NOT NULL
    AND base_station IS NOT NULL),
ok AS (SELECT base_station, slot FROM m GROUP BY ALL HAVING count(*) <= 200)
SELECT a.sub AS subscriber_a, b.sub AS subscriber_b, count(*) AS shared_slots,
  min(a.slot) AS first_slot_time
FROM m a JOIN m b ON a.base_station = b.base_station AND a.slot = b.slot AND a.sub < b.sub
JOIN ok ON ok.base_station = a.base_station AND ok.slot = a.slot
GROUP BY 1, 2 HAVING count(*) >= 3"""
