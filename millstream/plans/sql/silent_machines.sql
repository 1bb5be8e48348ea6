-- Machines without a reading in the 30 minutes before 2025-01-01 16:00 UTC.
WITH ids AS (
  SELECT machine_id FROM machines UNION SELECT machine_id FROM silver_events
), seen AS (
  SELECT machine_id, max(timezone('UTC', timestamp)) AS last_seen FROM silver_events
  WHERE timezone('UTC', timestamp) <= TIMESTAMP '2025-01-01 16:00:00' GROUP BY machine_id
), j AS (
  SELECT i.machine_id, s.last_seen,
         (epoch_us(TIMESTAMP '2025-01-01 16:00:00') - epoch_us(s.last_seen)) / 60000000.0 AS silent_minutes,
         i.machine_id IN (SELECT machine_id FROM machines) AS catalogued
  FROM ids i LEFT JOIN seen s ON s.machine_id = i.machine_id
)
SELECT * FROM j WHERE last_seen IS NULL OR silent_minutes > 30
