-- Bronze without the rows from before 2024-12-31 16:00 UTC whose event id silver holds.
SELECT b.* FROM bronze_events b
WHERE NOT coalesce(
    timezone('UTC', b.timestamp) < TIMESTAMP '2024-12-31 16:00:00'
    AND b.event_id IN (SELECT event_id FROM silver_events WHERE event_id IS NOT NULL), false)
