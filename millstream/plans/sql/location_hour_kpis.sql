-- Hourly KPIs per catalogue location (null for unknown machines).
WITH k AS (
  SELECT m.location, date_trunc('hour', timezone('UTC', s.timestamp)) AS hour_start,
         CAST(count(DISTINCT s.machine_id) AS BIGINT) AS machines, CAST(count(*) AS BIGINT) AS events, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, avg(energy_kw) AS avg_energy_kw,
  CAST(sum(production_count) AS BIGINT) AS total_production_count,
  CAST(count(*) FILTER (WHERE status = 'FAILURE') AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE status = 'ALERT') AS BIGINT) AS alerts,
  CAST(count(*) FILTER (WHERE status = 'OK') AS BIGINT) AS ok_events
  FROM silver_events s LEFT JOIN machines m ON s.machine_id = m.machine_id
  GROUP BY ALL
)
SELECT *, CAST(total_production_count AS DOUBLE) / (failures + alerts + 1) AS efficiency FROM k
