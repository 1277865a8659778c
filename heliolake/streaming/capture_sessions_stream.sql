WITH marked AS (
    SELECT *, captured_at_utc > INTERVAL 4 HOUR
        + lag(captured_at_utc) OVER (PARTITION BY entity_type, region_id ORDER BY captured_at_utc)
        AS opens
    FROM (SELECT DISTINCT entity_type, region_id, captured_at_utc FROM vintages)
)
SELECT entity_type, region_id, min(captured_at_utc) AS session_start,
    max(captured_at_utc) AS session_end, count(*) AS captures
FROM (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY entity_type, region_id ORDER BY captured_at_utc) AS session
    FROM marked)
GROUP BY entity_type, region_id, session
