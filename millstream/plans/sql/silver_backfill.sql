-- Silver after promoting 72 hours of bronze before 2025-01-02 00:00 UTC (processed_at is the run time).
WITH w AS (
  SELECT * FROM bronze_events
  WHERE timestamp >= TIMESTAMPTZ '2024-12-30 00:00:00+00' AND event_id IS NOT NULL AND machine_id IS NOT NULL
), c AS (
  SELECT DISTINCT ON (event_id) * FROM w
  ORDER BY event_id, timestamp DESC, machine_id DESC NULLS LAST, temperature DESC NULLS LAST,
           vibration DESC NULLS LAST, energy_kw DESC NULLS LAST, status DESC NULLS LAST, production_count DESC NULLS LAST
), cleaned AS (
  SELECT event_id, machine_id, timezone('UTC', timestamp) AS timestamp, temperature, vibration, energy_kw, status,
         production_count, coalesce(status = 'FAILURE', false) AS is_failure, CAST(NULL AS TIMESTAMP) AS processed_at,
         CAST(year(timezone('UTC', timestamp)) AS INTEGER) AS year, CAST(month(timezone('UTC', timestamp)) AS INTEGER) AS month,
         CAST(day(timezone('UTC', timestamp)) AS INTEGER) AS day, CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour
  FROM c
)
SELECT * FROM cleaned UNION ALL
SELECT event_id, machine_id, timezone('UTC', timestamp) AS timestamp, temperature, vibration, energy_kw, status,
       production_count, is_failure, timezone('UTC', processed_at) AS processed_at, year, month, day, hour
FROM silver_events s WHERE s.event_id IS NULL OR s.event_id NOT IN (SELECT event_id FROM cleaned)
