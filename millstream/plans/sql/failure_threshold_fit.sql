-- Per machine type, the temperature-to-limit ratio that best separates FAILURE readings.
WITH r AS (
  SELECT m.type, s.temperature / m.max_temperature AS ratio, s.status = 'FAILURE' AS fail
  FROM silver_events s JOIN machines m ON s.machine_id = m.machine_id
  WHERE m.type IS NOT NULL AND m.max_temperature > 0 AND s.temperature IS NOT NULL AND NOT isnan(s.temperature)
    AND s.status IN ('OK', 'ALERT', 'FAILURE')
), g AS (
  SELECT type, ratio, count(*) FILTER (WHERE fail) AS f, count(*) FILTER (WHERE NOT fail) AS o FROM r GROUP BY ALL
), c AS (
  SELECT type, ratio, sum(o) OVER w AS o_le, sum(f) OVER w AS f_le,
         sum(f) OVER (PARTITION BY type) AS f_tot, sum(f + o) OVER (PARTITION BY type) AS n
  FROM g WINDOW w AS (PARTITION BY type ORDER BY ratio ROWS UNBOUNDED PRECEDING)
)
SELECT type, CAST(n AS BIGINT) AS events, ratio AS threshold_ratio, (o_le + f_tot - f_le) / n AS accuracy
FROM c QUALIFY row_number() OVER (PARTITION BY type ORDER BY o_le + f_tot - f_le DESC, ratio) = 1
