-- Nearest-rank 99th percentiles of usable readings while status is exactly OK.
SELECT machine_id, CAST(count(*) AS BIGINT) AS ok_events,
       quantile_disc(CASE WHEN NOT isnan(temperature) THEN temperature END, 0.99) AS p99_temperature,
       quantile_disc(CASE WHEN NOT isnan(vibration) THEN vibration END, 0.99) AS p99_vibration
FROM silver_events WHERE status = 'OK' GROUP BY machine_id
