-- Sensor values on a ten-minute grid, interpolated between readings at most an hour apart.
WITH readings AS (
    SELECT machine_id, sensor, epoch_us(timestamp) AS t, avg(value) AS v
    FROM (SELECT machine_id, timestamp, temperature, vibration, energy_kw FROM silver_events)
    UNPIVOT (value FOR sensor IN (temperature, vibration, energy_kw))
    WHERE isfinite(value) GROUP BY ALL
),
linked AS (SELECT *, lead(t) OVER w AS t2, lead(v) OVER w AS v2 FROM readings WINDOW w AS (PARTITION BY machine_id, sensor ORDER BY t)),
grid AS (
    SELECT *, unnest(generate_series(t - t % 600000000, t + 3600000000, 600000000)) AS g FROM linked
),
found AS (
    SELECT machine_id, sensor, g, CASE WHEN g = t THEN v ELSE v + (v2 - v) * (g - t) / (t2 - t) END AS value
    FROM grid WHERE g = t OR (g > t AND g < t2 AND t2 - t <= 3600000000)
)
SELECT machine_id, make_timestamp(g) AS grid_ts, max(value) FILTER (sensor = 'temperature') AS temperature,
       max(value) FILTER (sensor = 'vibration') AS vibration, max(value) FILTER (sensor = 'energy_kw') AS energy_kw
FROM found GROUP BY machine_id, g
