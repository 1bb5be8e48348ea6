-- Production counted only while the status is exactly OK.
SELECT event_id, machine_id, timezone('UTC', timestamp) AS timestamp, status,
       CAST(CASE WHEN status = 'OK' THEN production_count ELSE 0 END AS INTEGER) AS production_count
FROM silver_events
