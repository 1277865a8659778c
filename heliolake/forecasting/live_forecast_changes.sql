WITH live AS (SELECT DISTINCT * FROM weather_hours WHERE source = 'live_forecast'),
runs AS (
    SELECT *, lag(fetched_at) OVER (PARTITION BY region_id ORDER BY fetched_at) AS previous
    FROM (SELECT DISTINCT region_id, fetched_at FROM live)
    QUALIFY previous IS NOT NULL
)
SELECT region_id, fetched_at, previous AS previous_fetched_at, count(newer - older) AS hours,
    avg(newer - older) AS mean_change, avg(abs(newer - older)) AS mean_abs_change,
    max(abs(newer - older)) AS max_abs_change
FROM runs
LEFT JOIN (
    SELECT region_id, fetched_at, time, shortwave_radiation AS newer
    FROM live WHERE time >= fetched_at) USING (region_id, fetched_at)
LEFT JOIN (SELECT region_id, fetched_at AS previous, time, shortwave_radiation AS older FROM live)
    USING (region_id, previous, time)
GROUP BY ALL
