WITH
-- include: latest_loads
,
samples AS (
    SELECT region_id, lead_days, time::DATE AS date, radiation, generation_mw, capacity_mwp
    FROM points
    JOIN (
        SELECT region_id, lead_days, time AS hour, shortwave_radiation AS radiation
        FROM hours WHERE source = 'previous_runs') USING (region_id, hour)
    WHERE generation_mw IS NOT NULL AND capacity_mwp > 0 AND radiation IS NOT NULL
),
fits AS (
    SELECT region_id, lead_days, days.date, count(*) AS train_rows,
        sum(radiation * generation_mw / capacity_mwp) / sum(radiation * radiation) AS slope
    FROM (SELECT DISTINCT region_id, lead_days, date FROM samples) AS days
    JOIN samples USING (region_id, lead_days)
    WHERE days.date - samples.date BETWEEN lead_days + 1 AND lead_days + 14
    GROUP BY ALL HAVING sum(radiation * radiation) <> 0
)
SELECT region_id, lead_days, date, train_rows, count(*) AS test_rows, slope,
    avg(abs(slope * radiation * capacity_mwp - generation_mw)) AS mae_mw
FROM samples JOIN fits USING (region_id, lead_days, date)
GROUP BY ALL
