SELECT service, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (status = 200) AS succeeded,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status IS NULL) AS no_answer,
    calls - succeeded - throttled - server_errors - no_answer AS other_errors,
    count(*) FILTER (attempt > 1) AS retries
FROM (
    SELECT DISTINCT source AS service, reply_id, fetched_at, attempt, status FROM weather_replies
    UNION ALL
    SELECT DISTINCT 'generation', reply_id, fetched_at, attempt, status FROM generation_replies)
GROUP BY service, hour_start
