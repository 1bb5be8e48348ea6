-- Readings bounded to zero to 1.3 times the machine's limit.
SELECT s.event_id, s.machine_id, timezone('UTC', s.timestamp) AS timestamp,
       CASE WHEN s.temperature IS NOT NULL AND NOT isnan(s.temperature) AND m.max_temperature IS NOT NULL THEN greatest(0.0, least(s.temperature, m.max_temperature * 1.3)) ELSE s.temperature END AS temperature,
       CASE WHEN s.vibration IS NOT NULL AND NOT isnan(s.vibration) AND m.max_vibration IS NOT NULL THEN greatest(0.0, least(s.vibration, m.max_vibration * 1.3)) ELSE s.vibration END AS vibration,
       CASE WHEN s.energy_kw IS NOT NULL AND NOT isnan(s.energy_kw) AND m.max_energy_kw IS NOT NULL THEN greatest(0.0, least(s.energy_kw, m.max_energy_kw * 1.3)) ELSE s.energy_kw END AS energy_kw
FROM silver_events s LEFT JOIN machines m ON s.machine_id = m.machine_id
