-- Status each reading's values give under its machine's limits.
SELECT s.event_id, s.machine_id, timezone('UTC', s.timestamp) AS timestamp, s.status,
       CASE WHEN m.max_temperature IS NULL OR m.max_vibration IS NULL THEN NULL
            WHEN (s.temperature IS NOT NULL AND NOT isnan(s.temperature) AND s.temperature > m.max_temperature)
              OR (s.vibration IS NOT NULL AND NOT isnan(s.vibration) AND s.vibration > m.max_vibration) THEN 'FAILURE'
            WHEN (s.temperature IS NOT NULL AND NOT isnan(s.temperature) AND s.temperature > 0.9 * m.max_temperature)
              OR (s.vibration IS NOT NULL AND NOT isnan(s.vibration) AND s.vibration > 0.9 * m.max_vibration) THEN 'ALERT'
            ELSE 'OK' END AS derived_status
FROM silver_events s LEFT JOIN machines m ON s.machine_id = m.machine_id
