WITH
-- include: weather_bodies
SELECT reply_id, verdict, top_keys, if(verdict = 'ok', length, NULL) AS row_count
FROM weather_verdicts
