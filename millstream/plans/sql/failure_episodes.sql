-- Maximal runs of consecutive ALERT/FAILURE readings per machine.
WITH s AS (
  SELECT machine_id, event_id, timezone('UTC', timestamp) AS ts, status, status IN ('ALERT', 'FAILURE') AS trouble
  FROM silver_events WHERE status IN ('OK', 'ALERT', 'FAILURE')
), o AS (
  SELECT *, lag(trouble) OVER w AS prev_trouble, lead(ts) OVER w AS next_ts
  FROM s WINDOW w AS (PARTITION BY machine_id ORDER BY ts, event_id NULLS LAST)
), n AS (
  SELECT *, sum(CASE WHEN trouble AND NOT coalesce(prev_trouble, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY machine_id ORDER BY ts, event_id NULLS LAST ROWS UNBOUNDED PRECEDING) AS ep
  FROM o
), e AS (
  SELECT machine_id, ep, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS events,
         CAST(count(*) FILTER (WHERE status = 'FAILURE') AS BIGINT) AS failures,
         last(next_ts ORDER BY ts, event_id NULLS LAST) AS recovered_ts
  FROM n WHERE trouble GROUP BY machine_id, ep
)
SELECT machine_id, start_ts, end_ts, events, failures, recovered_ts FROM e
