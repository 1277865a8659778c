WITH
-- include: weather_bodies
,
-- include: generation_bodies
SELECT dataset, verdict, count(*) AS replies,
    sum(if(verdict = 'ok', length, NULL))::BIGINT AS row_count, min(reply_id) AS first_reply_id
FROM (
    SELECT dataset, verdict, reply_id, length FROM verdicts
    UNION ALL
    SELECT 'weather', verdict, reply_id, length FROM weather_verdicts)
GROUP BY dataset, verdict
