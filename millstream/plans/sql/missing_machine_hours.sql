-- Hours without readings between each machine's first and last reading hour.
WITH h AS (
  SELECT DISTINCT machine_id, date_trunc('hour', timezone('UTC', timestamp)) AS hs FROM silver_events
), sp AS (
  SELECT machine_id, min(hs) AS lo, max(hs) AS hi FROM h GROUP BY machine_id
), a AS (
  SELECT machine_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM sp
)
SELECT a.machine_id, a.hour_start FROM a ANTI JOIN h ON a.machine_id = h.machine_id AND a.hour_start = h.hs
