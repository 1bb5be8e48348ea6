-- One row per machine for a status board at 2025-01-01 16:00 UTC.
WITH s AS (
  SELECT machine_id, event_id, status, timezone('UTC', timestamp) AS ts FROM silver_events
  WHERE timezone('UTC', timestamp) <= TIMESTAMP '2025-01-01 16:00:00'
), r AS (
  SELECT machine_id, max(ts) AS last_seen,
         arg_max({'s': status}, (ts, event_id IS NOT NULL, event_id)).s AS latest_status,
         count(*) FILTER (WHERE status = 'FAILURE' AND ts >= TIMESTAMP '2025-01-01 16:00:00' - INTERVAL 24 HOURS) AS failures_24h
  FROM s GROUP BY machine_id
), g AS (
  SELECT machine_id, arg_max({'e': efficiency}, (year, month, day, hour)).e AS latest_efficiency FROM gold_kpis GROUP BY machine_id
), ids AS (SELECT machine_id FROM silver_events UNION SELECT machine_id FROM machines)
SELECT ids.machine_id, ids.machine_id IN (SELECT machine_id FROM machines) AS catalogued, r.last_seen,
       (epoch_us(TIMESTAMP '2025-01-01 16:00:00') - epoch_us(r.last_seen)) / 60000000.0 AS silent_minutes,
       r.latest_status, CAST(coalesce(r.failures_24h, 0) AS BIGINT) AS failures_24h, g.latest_efficiency
FROM ids LEFT JOIN r ON r.machine_id = ids.machine_id LEFT JOIN g ON g.machine_id = ids.machine_id
