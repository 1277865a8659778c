WITH
-- include: weather_bodies
SELECT source, lead_days, region_id, strftime(time, '%Y-%m') AS month, count(*) AS row_count,
    min(time) AS first_time, max(time) AS last_time, sum(shortwave_radiation) AS radiation_sum,
    replaced
FROM (
    SELECT *, true AS replaced FROM weather_rows
    UNION ALL BY NAME
    SELECT *, false AS replaced FROM weather_hours)
GROUP BY source, lead_days, region_id, month, replaced
QUALIFY replaced = bool_or(replaced) OVER (PARTITION BY source, lead_days, region_id, month)
