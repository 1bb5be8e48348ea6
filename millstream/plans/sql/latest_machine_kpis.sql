-- Each machine's gold row with the latest hour.
SELECT DISTINCT ON (machine_id) *
FROM gold_kpis ORDER BY machine_id, year DESC, month DESC, day DESC, hour DESC
