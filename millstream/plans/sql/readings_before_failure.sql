-- Sensor loads by machine type and ten-minute steps left until the next failure.
WITH waits AS (
    SELECT m.*, s.temperature, s.vibration, s.energy_kw,
           (SELECT min(epoch_us(f.timestamp)) FROM silver_events f WHERE f.machine_id = s.machine_id AND f.status = 'FAILURE' AND f.timestamp > s.timestamp)
           - epoch_us(s.timestamp) AS wait
    FROM silver_events s JOIN machines m USING (machine_id) WHERE s.status IN ('OK', 'ALERT')
)
SELECT type, CASE WHEN wait < 7200000000 THEN (wait // 600000000)::INT END AS steps_before, count(*) AS readings,
       avg(temperature / max_temperature) FILTER (isfinite(temperature) AND max_temperature > 0) AS temperature_load,
       avg(vibration / max_vibration) FILTER (isfinite(vibration) AND max_vibration > 0) AS vibration_load,
       avg(energy_kw / max_energy_kw) FILTER (isfinite(energy_kw) AND max_energy_kw > 0) AS energy_load
FROM waits GROUP BY ALL
