-- Energy per machine and date; each reading's power holds until the next one, an hour at most.
WITH readings AS (
    SELECT machine_id, timestamp AS t, avg(energy_kw) AS power
    FROM silver_events
    WHERE energy_kw IS NOT NULL AND NOT isnan(energy_kw)
    GROUP BY ALL
),
spans AS (
    SELECT machine_id, power, t, least(lead(t) OVER (PARTITION BY machine_id ORDER BY t), t + INTERVAL 1 HOUR) AS until,
           lead(t) OVER (PARTITION BY machine_id ORDER BY t) IS NULL AS last
    FROM readings
),
parts AS (
    SELECT machine_id, power, t::DATE AS event_date, t AS a, least(until, date_trunc('day', t) + INTERVAL 1 DAY) AS b FROM spans WHERE NOT last
    UNION ALL
    SELECT machine_id, power, until::DATE, date_trunc('day', until), until FROM spans WHERE NOT last AND until::DATE > t::DATE
),
used AS (
    SELECT machine_id, event_date, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS metered_hours,
           sum(power * (epoch_us(b) - epoch_us(a)) / 3.6e9) AS energy_kwh
    FROM parts
    WHERE b > a
    GROUP BY ALL
),
made AS (SELECT machine_id, timestamp::DATE AS event_date, sum(production_count) AS units FROM silver_events GROUP BY ALL)
SELECT machine_id, event_date, metered_hours, energy_kwh, coalesce(units, 0)::BIGINT AS units, energy_kwh / nullif(units, 0)::DOUBLE AS kwh_per_unit
FROM used LEFT JOIN made USING (machine_id, event_date)
