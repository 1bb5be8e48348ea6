-- Readings more than three population deviations from their machine's mean.
WITH l AS (
  SELECT s.event_id, s.machine_id, timezone('UTC', s.timestamp) AS timestamp, v.sensor, v.reading
  FROM silver_events s,
  LATERAL (VALUES ('temperature', s.temperature), ('vibration', s.vibration), ('energy_kw', s.energy_kw)) v(sensor, reading)
  WHERE v.reading IS NOT NULL AND NOT isnan(v.reading)
), st AS (
  SELECT machine_id, sensor, avg(reading) AS mu, stddev_pop(reading) AS sd FROM l GROUP BY ALL
)
SELECT l.event_id, l.machine_id, l.timestamp, l.sensor, l.reading, (l.reading - st.mu) / st.sd AS z
FROM l JOIN st USING (machine_id, sensor)
WHERE st.sd > 0 AND abs(l.reading - st.mu) > 3 * st.sd
