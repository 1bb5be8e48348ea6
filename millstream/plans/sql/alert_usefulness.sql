-- Failures within an hour after alerts and OK readings, and failures with an alert in the hour before.
WITH readings AS (SELECT machine_id, timestamp AS t, status FROM silver_events WHERE status IN ('OK', 'ALERT', 'FAILURE')),
marked AS (
    SELECT r.machine_id, r.status,
           EXISTS (SELECT 1 FROM readings f WHERE f.machine_id = r.machine_id AND f.status = 'FAILURE' AND f.t > r.t AND f.t <= r.t + INTERVAL 1 HOUR) AS followed,
           EXISTS (SELECT 1 FROM readings a WHERE a.machine_id = r.machine_id AND a.status = 'ALERT' AND a.t < r.t AND a.t >= r.t - INTERVAL 1 HOUR) AS warned
    FROM readings r
),
counted AS (
    SELECT type, count(*) FILTER (status = 'ALERT') AS alerts, count(*) FILTER (status = 'ALERT' AND followed) AS followed_alerts,
           count(*) FILTER (status = 'OK') AS ok_events, count(*) FILTER (status = 'OK' AND followed) AS followed_ok,
           count(*) FILTER (status = 'FAILURE') AS failures, count(*) FILTER (status = 'FAILURE' AND warned) AS warned_failures
    FROM marked LEFT JOIN machines USING (machine_id)
    GROUP BY type
)
SELECT *, followed_alerts / nullif(alerts, 0)::DOUBLE AS alert_hit_rate, followed_ok / nullif(ok_events, 0)::DOUBLE AS ok_hit_rate,
       warned_failures / nullif(failures, 0)::DOUBLE AS warned_share
FROM counted
