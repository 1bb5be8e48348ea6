-- Gold after every bronze event since 2024-12-30 that silver lacks was promoted.
WITH cleaned AS (
    SELECT event_id, machine_id, timestamp, temperature, vibration, energy_kw, status, production_count,
           row_number() OVER (
               PARTITION BY event_id
               ORDER BY timestamp DESC, machine_id DESC NULLS LAST, temperature DESC NULLS LAST, vibration DESC NULLS LAST,
                        energy_kw DESC NULLS LAST, status DESC NULLS LAST, production_count DESC NULLS LAST
           ) AS place
    FROM bronze_events
    WHERE timestamp >= TIMESTAMP '2024-12-30 00:00:00' AND event_id IS NOT NULL AND machine_id IS NOT NULL
),
added AS (
    SELECT machine_id, year(timestamp)::INT AS year, month(timestamp)::INT AS month, day(timestamp)::INT AS day,
           hour(timestamp)::INT AS hour, temperature, vibration, energy_kw, status, production_count
    FROM cleaned
    WHERE place = 1 AND event_id NOT IN (SELECT event_id FROM silver_events WHERE event_id IS NOT NULL)
),
every AS (
    SELECT * FROM added
    UNION ALL
    SELECT machine_id, year, month, day, hour, temperature, vibration, energy_kw, status, production_count
    FROM silver_events
    SEMI JOIN added USING (machine_id, year, month, day, hour)
),
counted AS (
    SELECT machine_id, year, month, day, hour, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration,
           avg(energy_kw) AS avg_energy_kw, sum(production_count)::BIGINT AS total_production_count,
           count(*) FILTER (status = 'FAILURE') AS failures, count(*) FILTER (status = 'ALERT') AS alerts,
           count(*) FILTER (status = 'OK') AS ok_events
    FROM every
    GROUP BY ALL
)
SELECT *, total_production_count / (failures + alerts + 1)::DOUBLE AS efficiency FROM counted
UNION ALL
SELECT machine_id, year, month, day, hour, avg_temperature, avg_vibration, avg_energy_kw, total_production_count,
       failures, alerts, ok_events, efficiency
FROM gold_kpis
ANTI JOIN counted USING (machine_id, year, month, day, hour)
