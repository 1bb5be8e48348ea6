-- Hourly KPIs per machine and silver hour over the whole silver table.
WITH k AS (
  SELECT machine_id, year, month, day, hour, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, avg(energy_kw) AS avg_energy_kw,
  CAST(sum(production_count) AS BIGINT) AS total_production_count,
  CAST(count(*) FILTER (WHERE status = 'FAILURE') AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE status = 'ALERT') AS BIGINT) AS alerts,
  CAST(count(*) FILTER (WHERE status = 'OK') AS BIGINT) AS ok_events
  FROM silver_events GROUP BY machine_id, year, month, day, hour
)
SELECT *, CAST(total_production_count AS DOUBLE) / (failures + alerts + 1) AS efficiency FROM k
