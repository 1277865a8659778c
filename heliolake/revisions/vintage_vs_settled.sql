WITH
-- include: latest_loads
SELECT *, settled_mw - first_mw AS first_revision_mw, settled_mw - last_mw AS last_revision_mw
FROM (
    SELECT entity_type, region_id, time, count(*) AS captures,
        min(captured_at_utc) AS first_captured_at,
        arg_min(generation_mw, captured_at_utc) AS first_mw,
        max(captured_at_utc) AS last_captured_at,
        arg_max(generation_mw, captured_at_utc) AS last_mw
    FROM (SELECT DISTINCT * FROM vintages WHERE generation_mw IS NOT NULL)
    GROUP BY ALL)
LEFT JOIN settled USING (entity_type, region_id, time)
