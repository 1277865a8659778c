SELECT dataset, kind, lead_days, region_id, strftime(time, '%Y-%m') AS month,
    count(*) AS row_count, count(DISTINCT time) AS periods,
    min(time) AS first_time, max(time) AS last_time,
    count(DISTINCT time) / max(per_day * day(last_day(time::DATE))) AS coverage
FROM (
    SELECT 'weather' AS dataset, source AS kind, lead_days, region_id, time, 24 AS per_day
    FROM weather_hours
    UNION ALL
    SELECT 'generation', entity_type, 0, region_id, time, 48 FROM generation_periods)
GROUP BY ALL
