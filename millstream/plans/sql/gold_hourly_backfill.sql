-- Gold after hourly aligned refreshes from 2024-12-31 01:00 to 2025-01-01 16:00 UTC.
WITH r AS (
  SELECT *, CAST(total_production_count AS DOUBLE) / (failures + alerts + 1) AS efficiency FROM (
    SELECT machine_id, year, month, day, hour, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, avg(energy_kw) AS avg_energy_kw,
    CAST(sum(production_count) AS BIGINT) AS total_production_count,
    CAST(count(*) FILTER (WHERE status = 'FAILURE') AS BIGINT) AS failures,
    CAST(count(*) FILTER (WHERE status = 'ALERT') AS BIGINT) AS alerts,
    CAST(count(*) FILTER (WHERE status = 'OK') AS BIGINT) AS ok_events
    FROM silver_events WHERE (year * 1000000 + month * 10000 + day * 100 + hour) BETWEEN 2024123100 AND 2025010116
    GROUP BY machine_id, year, month, day, hour)
)
SELECT * FROM r UNION ALL SELECT * FROM gold_kpis g WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.machine_id = g.machine_id AND r.year = g.year AND r.month = g.month AND r.day = g.day AND r.hour = g.hour)
