-- Per catalogued machine: limits known, silver rows and last reading.
SELECT m.machine_id,
       (m.max_temperature IS NOT NULL AND m.max_vibration IS NOT NULL AND m.max_energy_kw IS NOT NULL) AS has_limits,
       CAST(count(s.machine_id) AS BIGINT) AS events, timezone('UTC', max(s.timestamp)) AS last_seen
FROM machines m LEFT JOIN silver_events s ON s.machine_id = m.machine_id
GROUP BY m.machine_id, m.max_temperature, m.max_vibration, m.max_energy_kw
