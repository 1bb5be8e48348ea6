-- Nearest-rank percentiles of usable temperatures per machine and UTC date.
SELECT machine_id, CAST(timezone('UTC', timestamp) AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS "values",
       quantile_disc(temperature, 0.5) AS p50_temperature,
       quantile_disc(temperature, 0.95) AS p95_temperature,
       quantile_disc(temperature, 0.99) AS p99_temperature
FROM silver_events WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY ALL
