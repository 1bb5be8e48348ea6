-- Silver readings of machines the catalogue does not know.
SELECT machine_id, CAST(count(*) AS BIGINT) AS events,
       timezone('UTC', min(timestamp)) AS first_ts, timezone('UTC', max(timestamp)) AS last_ts
FROM silver_events s WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.machine_id = s.machine_id)
GROUP BY machine_id
