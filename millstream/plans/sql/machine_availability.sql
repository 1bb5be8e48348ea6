-- Share of each machine's daily readings that report exactly OK.
SELECT machine_id, CAST(timezone('UTC', timestamp) AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE status = 'OK') AS BIGINT) AS ok_events,
       CAST(count(*) FILTER (WHERE status = 'OK') AS DOUBLE) / count(*) AS availability
FROM silver_events GROUP BY ALL
