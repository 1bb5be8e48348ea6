-- A new gold table from the aligned refresh at 2025-01-01 14:30 UTC.
SELECT *, CAST(total_production_count AS DOUBLE) / (failures + alerts + 1) AS efficiency FROM (
  SELECT machine_id, year, month, day, hour, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, avg(energy_kw) AS avg_energy_kw,
    CAST(sum(production_count) AS BIGINT) AS total_production_count,
    CAST(count(*) FILTER (WHERE status = 'FAILURE') AS BIGINT) AS failures,
    CAST(count(*) FILTER (WHERE status = 'ALERT') AS BIGINT) AS alerts,
    CAST(count(*) FILTER (WHERE status = 'OK') AS BIGINT) AS ok_events
  FROM silver_events WHERE (year * 1000000 + month * 10000 + day * 100 + hour) BETWEEN 2025010113 AND 2025010114
  GROUP BY machine_id, year, month, day, hour)
WHERE EXISTS (SELECT 1 FROM silver_events WHERE timestamp BETWEEN TIMESTAMPTZ '2025-01-01 13:30:00+00' AND TIMESTAMPTZ '2025-01-01 14:30:00+00')
