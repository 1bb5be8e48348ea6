-- Daily failures and production by location and type, with location subtotals and day totals.
WITH s AS (
  SELECT CAST(timezone('UTC', s.timestamp) AS DATE) AS event_date, m.location, m.type, s.status, s.production_count
  FROM silver_events s LEFT JOIN machines m ON s.machine_id = m.machine_id
), g AS (
  SELECT event_date, location, type, grouping(location, type) AS gid,
         CAST(count(*) AS BIGINT) AS events,
         CAST(count(*) FILTER (WHERE status = 'FAILURE') AS BIGINT) AS failures,
         CAST(count(*) FILTER (WHERE status = 'ALERT') AS BIGINT) AS alerts,
         CAST(sum(production_count) AS BIGINT) AS total_production_count
  FROM s GROUP BY GROUPING SETS ((event_date, location, type), (event_date, location), (event_date))
)
SELECT event_date, CASE gid WHEN 0 THEN 'location_type' WHEN 1 THEN 'location' ELSE 'all' END AS level,
       location, type, events, failures, alerts, total_production_count
FROM g
