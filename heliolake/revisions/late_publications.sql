SELECT entity_type, region_id, time, first_seen_at, count(*) AS missed_captures,
    max(captured_at_utc) AS last_missed_at
FROM (
    SELECT entity_type, region_id, time, period_end_utc, min(captured_at_utc) AS first_seen_at
    FROM vintages WHERE generation_mw IS NOT NULL GROUP BY ALL)
JOIN (SELECT DISTINCT entity_type, region_id, captured_at_utc FROM vintages)
    USING (entity_type, region_id)
WHERE captured_at_utc < first_seen_at
    AND captured_at_utc >= period_end_utc + INTERVAL 15 MINUTE
    AND captured_at_utc <= period_end_utc + INTERVAL 24 HOUR
GROUP BY ALL
