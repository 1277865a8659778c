WITH
-- include: weather_bodies
,
-- include: generation_bodies
SELECT dataset, strftime(time, '%Y-%m') AS month, count(*) AS row_count,
    count(DISTINCT reply_id) AS replies, min(time) AS first_time, max(time) AS last_time
FROM (
    SELECT dataset, reply_id, time FROM sound_rows
    UNION ALL
    SELECT 'weather', reply_id, time FROM weather_rows)
GROUP BY ALL
