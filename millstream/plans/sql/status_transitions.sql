-- Per machine, counts of consecutive readings whose statuses differ.
WITH s AS (
  SELECT machine_id, status,
         lag(status) OVER (PARTITION BY machine_id ORDER BY timestamp, event_id NULLS LAST) AS prev
  FROM silver_events WHERE status IS NOT NULL
)
SELECT machine_id, prev AS from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM s WHERE prev IS NOT NULL AND prev <> status GROUP BY ALL
