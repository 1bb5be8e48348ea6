-- Whole-fleet hourly summary.
WITH k AS (
  SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour_start,
         CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT machine_id) AS BIGINT) AS active_machines, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, avg(energy_kw) AS avg_energy_kw,
  CAST(sum(production_count) AS BIGINT) AS total_production_count,
  CAST(count(*) FILTER (WHERE status = 'FAILURE') AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE status = 'ALERT') AS BIGINT) AS alerts,
  CAST(count(*) FILTER (WHERE status = 'OK') AS BIGINT) AS ok_events
  FROM silver_events GROUP BY ALL
)
SELECT *, CAST(total_production_count AS DOUBLE) / (failures + alerts + 1) AS efficiency, CAST(failures AS DOUBLE) / events AS failure_share FROM k
