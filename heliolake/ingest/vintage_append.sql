SELECT entity_type, region_id, captured_at_utc::DATE AS capture_date,
    count(DISTINCT captured_at_utc) AS captures, count(*) AS row_count,
    min(time) AS first_time, max(time) AS last_time, sum(generation_mw) AS generation_sum
FROM vintages
GROUP BY ALL
