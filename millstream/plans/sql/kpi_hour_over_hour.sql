-- Change of each gold row's KPIs against the same machine's previous hour.
WITH g AS (
  SELECT DISTINCT *, make_timestamp(year, month, day, hour, 0, 0) AS hs FROM gold_kpis
)
SELECT g.machine_id, g.year, g.month, g.day, g.hour,
       g.avg_temperature - p.avg_temperature AS change_avg_temperature,
       g.total_production_count - p.total_production_count AS change_total_production_count,
       g.failures - p.failures AS change_failures
FROM g LEFT JOIN g p ON p.machine_id = g.machine_id AND p.hs = g.hs - INTERVAL 1 HOUR
