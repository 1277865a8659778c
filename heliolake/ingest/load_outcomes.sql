WITH
-- include: valid_weather_specs
,
-- include: spec_chunks
,
-- include: weather_bodies
,
-- include: generation_bodies
,
wanted AS (
    SELECT 'weather' AS dataset, spec_id, 1 AS chunk_no,
        min(reply_id) FILTER (status = 200 AND attempt <= 5) AS reply_id
    FROM valid_specs LEFT JOIN weather_replies USING (spec_id) GROUP BY ALL
    UNION ALL
    SELECT 'generation', spec_id, chunk_no, min(reply_id) FILTER (status = 200 AND attempt <= 5)
    FROM chunks LEFT JOIN generation_replies USING (spec_id, chunk_no) GROUP BY ALL
),
judged AS (
    SELECT 'weather' AS dataset, reply_id, verdict, length FROM weather_verdicts
    UNION ALL
    SELECT dataset, reply_id, verdict, length FROM verdicts
),
accounts AS (
    SELECT dataset, spec_id, count(*) AS sent, count(failure) AS failed, sum(length) AS row_count,
        min(chunk_no) FILTER (failure IS NOT NULL) AS first_failed,
        arg_min(failure, chunk_no) FILTER (failure IS NOT NULL) AS first_failure
    FROM (
        SELECT *, CASE WHEN reply_id IS NULL THEN 'unanswered' WHEN verdict <> 'ok' THEN 'unsound'
            END AS failure
        FROM wanted LEFT JOIN judged USING (dataset, reply_id))
    GROUP BY ALL
)
SELECT dataset, spec_id,
    if(sent IS NULL, 'invalid', coalesce(first_failure, if(row_count = 0, 'empty', 'loaded')))
        AS outcome,
    coalesce(sent, 0)::INT AS requests, coalesce(failed, 0)::INT AS failed_requests, first_failed,
    if(outcome = 'loaded', row_count, 0)::BIGINT AS rows_stored
FROM (
    SELECT 'weather' AS dataset, spec_id FROM weather_specs
    UNION ALL
    SELECT 'generation', spec_id FROM generation_specs)
LEFT JOIN accounts USING (dataset, spec_id)
