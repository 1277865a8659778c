WITH
-- include: latest_loads
SELECT region_id, min(time) AS outage_start, max(period_end_utc) AS outage_end,
    count(*) AS periods, avg(radiation) AS mean_radiation
FROM (
    SELECT *,
        epoch(time) - 1800 * row_number() OVER (PARTITION BY region_id ORDER BY time) AS island
    FROM points JOIN truth USING (region_id, hour)
    WHERE generation_mw <= 0 AND radiation >= 100)
GROUP BY region_id, island
HAVING count(*) >= 2
