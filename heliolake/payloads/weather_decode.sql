WITH
-- include: weather_bodies
SELECT reply_id, position, variable, source, lead_days, region_id, time, value, latitude, longitude
FROM weather_verdicts
JOIN weather_times USING (reply_id)
JOIN weather_values USING (reply_id, position)
WHERE verdict = 'ok'
