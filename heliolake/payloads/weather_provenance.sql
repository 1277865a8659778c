WITH
-- include: weather_bodies
SELECT reply_id, spec_id, source, lead_days, region_id, latitude, longitude, fetched_at,
    length AS hours, min(time) AS first_time, max(time) AS last_time
FROM weather_verdicts LEFT JOIN weather_times USING (reply_id)
WHERE verdict = 'ok'
GROUP BY ALL
