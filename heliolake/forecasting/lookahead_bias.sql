WITH
-- include: latest_loads
,
trials AS (
    SELECT region_id, time < TIMESTAMPTZ '2025-04-01 00:00:00Z' AS trains,
        generation_mw / capacity_mwp AS yield,
        unnest(['hindsight', 'deployed', 'honest']) AS setup,
        unnest([radiation, radiation, forecast]) AS learned,
        unnest([radiation, forecast, forecast]) AS tested
    FROM points
    JOIN truth USING (region_id, hour)
    JOIN (
        SELECT region_id, time AS hour, shortwave_radiation AS forecast
        FROM hours WHERE source = 'previous_runs' AND lead_days = 1) USING (region_id, hour)
    WHERE generation_mw IS NOT NULL AND capacity_mwp > 0 AND forecast IS NOT NULL
),
fits AS (
    SELECT region_id, setup, count(*) AS train_rows,
        sum(learned * yield) / sum(learned * learned) AS slope
    FROM trials WHERE trains
    GROUP BY ALL HAVING sum(learned * learned) <> 0
)
SELECT region_id, setup, train_rows, count(*) AS test_rows, slope,
    avg(abs(slope * tested - yield)) AS mae
FROM trials JOIN fits USING (region_id, setup)
WHERE NOT trains
GROUP BY ALL
