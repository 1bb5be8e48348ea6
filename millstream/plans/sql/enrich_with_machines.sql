-- Silver readings with their machine's catalogue attributes.
SELECT s.event_id, s.machine_id, timezone('UTC', s.timestamp) AS timestamp, s.temperature, s.vibration, s.energy_kw,
       s.status, s.production_count, s.is_failure, timezone('UTC', s.processed_at) AS processed_at,
       s.year, s.month, s.day, s.hour,
       m.type, m.model, m.manufacturer, m.location, m.install_date, m.max_temperature, m.max_vibration, m.max_energy_kw
FROM silver_events s LEFT JOIN machines m ON s.machine_id = m.machine_id
