-- Quarter hours in which far more machines of an area fail than usual.
WITH slots AS (
    SELECT location, time_bucket(INTERVAL 15 MINUTES, timezone('UTC', timestamp)) AS slot_start,
           count(DISTINCT machine_id) AS reporting, count(DISTINCT machine_id) FILTER (status = 'FAILURE') AS failing
    FROM silver_events JOIN machines USING (machine_id)
    WHERE status IN ('OK', 'ALERT', 'FAILURE') AND location IS NOT NULL GROUP BY ALL
),
usual AS (SELECT *, sum(failing) OVER (PARTITION BY location) / (sum(reporting) OVER (PARTITION BY location))::DOUBLE AS share FROM slots)
SELECT location, slot_start, reporting, failing, reporting * share AS expected_failing
FROM usual WHERE failing >= 2 AND failing - reporting * share > 3 * sqrt(reporting * share * (1 - share))
