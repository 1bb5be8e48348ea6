-- Per reading, the machine's mean temperature and vibration over the hour up to it, ties included.
SELECT event_id, machine_id, timezone('UTC', timestamp) AS timestamp,
       CAST(count(*) OVER w AS BIGINT) AS window_events,
       avg(temperature) OVER w AS rolling_avg_temperature,
       avg(vibration) OVER w AS rolling_avg_vibration
FROM silver_events
WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
