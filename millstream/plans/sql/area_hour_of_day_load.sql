-- Per catalogued location and UTC hour of day: readings and mean load against limits.
SELECT m.location, CAST(hour(timezone('UTC', s.timestamp)) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT s.machine_id) AS BIGINT) AS machines,
       avg(CASE WHEN s.temperature IS NOT NULL AND NOT isnan(s.temperature) AND m.max_temperature > 0 THEN s.temperature / m.max_temperature END) AS temperature_load,
       avg(CASE WHEN s.vibration IS NOT NULL AND NOT isnan(s.vibration) AND m.max_vibration > 0 THEN s.vibration / m.max_vibration END) AS vibration_load,
       avg(CASE WHEN s.energy_kw IS NOT NULL AND NOT isnan(s.energy_kw) AND m.max_energy_kw > 0 THEN s.energy_kw / m.max_energy_kw END) AS energy_load
FROM silver_events s JOIN machines m ON s.machine_id = m.machine_id
WHERE m.location IS NOT NULL
GROUP BY ALL
