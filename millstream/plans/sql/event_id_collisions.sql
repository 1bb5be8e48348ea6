-- Event ids carried by two or more different (machine, time) pairs in bronze.
WITH b AS (
  SELECT event_id, machine_id, timezone('UTC', timestamp) AS ts FROM bronze_events
  WHERE event_id IS NOT NULL AND machine_id IS NOT NULL AND timestamp IS NOT NULL
), g AS (
  SELECT event_id, CAST(count(DISTINCT (machine_id, ts)) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS rows,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM b GROUP BY event_id
)
SELECT g.*, (SELECT min(machine_id) FROM b WHERE b.event_id = g.event_id AND b.ts = g.last_ts) AS kept_machine_id
FROM g WHERE versions >= 2
