-- Per UTC hour: bronze rows, valid ids, silver rows and valid ids never promoted.
WITH b AS (
  SELECT date_trunc('hour', timezone('UTC', timestamp)) AS h, * FROM bronze_events WHERE timestamp IS NOT NULL
), s AS (
  SELECT date_trunc('hour', timezone('UTC', timestamp)) AS h, * FROM silver_events
), v AS (
  SELECT DISTINCT h, event_id FROM b WHERE event_id IS NOT NULL AND machine_id IS NOT NULL
), hours AS (SELECT h FROM b UNION SELECT h FROM s)
SELECT hours.h AS hour_start,
       CAST((SELECT count(*) FROM b WHERE b.h = hours.h) AS BIGINT) AS bronze_rows,
       CAST((SELECT count(*) FROM v WHERE v.h = hours.h) AS BIGINT) AS valid_ids,
       CAST((SELECT count(*) FROM s WHERE s.h = hours.h) AS BIGINT) AS silver_rows,
       CAST((SELECT count(*) FROM v WHERE v.h = hours.h
             AND v.event_id NOT IN (SELECT event_id FROM silver_events WHERE event_id IS NOT NULL)) AS BIGINT) AS unpromoted_ids
FROM hours
