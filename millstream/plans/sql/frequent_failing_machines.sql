-- Machines with at least 1% of all bronze FAILURE readings (exact counts).
WITH f AS (
  SELECT machine_id, CAST(count(*) AS BIGINT) AS n FROM bronze_events
  WHERE status = 'FAILURE' AND machine_id IS NOT NULL GROUP BY machine_id
), t AS (SELECT sum(n) AS total FROM f)
SELECT machine_id, n AS failures_estimate, n / total AS share_estimate FROM f, t WHERE n >= 0.01 * total
