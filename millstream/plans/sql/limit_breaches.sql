-- Readings above their machine's limit.
WITH s AS (
  SELECT s.event_id, s.machine_id, timezone('UTC', s.timestamp) AS timestamp, v.sensor, v.reading, v.max_limit
  FROM silver_events s JOIN machines m ON s.machine_id = m.machine_id,
  LATERAL (VALUES ('temperature', s.temperature, m.max_temperature),
                  ('vibration', s.vibration, m.max_vibration),
                  ('energy_kw', s.energy_kw, m.max_energy_kw)) v(sensor, reading, max_limit)
)
SELECT *, reading / max_limit AS ratio FROM s
WHERE reading IS NOT NULL AND max_limit IS NOT NULL AND NOT isnan(reading) AND reading > max_limit
