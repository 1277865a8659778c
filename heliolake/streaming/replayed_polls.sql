WITH wanted AS (
    SELECT 'generation' AS service, entity_type, region_id FROM grid_regions
    UNION ALL
    SELECT 'live_forecast', entity_type, region_id FROM grid_regions
    WHERE entity_type = 'gsp' AND latitude + longitude IS NOT NULL),
endings AS (
    SELECT service, entity_type, region_id, poll_no,
        min(attempt) FILTER (status = 200 AND attempt <= 5) AS success
    FROM wanted CROSS JOIN (SELECT DISTINCT poll_no FROM poll_replies)
    LEFT JOIN poll_replies USING (service, entity_type, region_id, poll_no) GROUP BY ALL)
SELECT service, entity_type, region_id, count(*) AS polls,
    sum(coalesce(success, 5))::BIGINT AS calls, count(success) AS answers
FROM endings GROUP BY ALL
