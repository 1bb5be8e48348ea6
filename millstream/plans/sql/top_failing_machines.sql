-- Ten machines with most FAILURE readings per UTC day, ties by machine id.
WITH c AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS event_date, machine_id, CAST(count(*) AS BIGINT) AS failures
  FROM silver_events WHERE status = 'FAILURE' GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY failures DESC, machine_id) AS INTEGER) AS rank FROM c
)
SELECT event_date, rank, machine_id, failures FROM r WHERE rank <= 10
