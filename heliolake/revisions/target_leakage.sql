WITH
-- include: latest_loads
SELECT entity_type, region_id, count(*) AS samples,
    avg(abs(live_mw - target_mw)) AS live_mae_mw,
    avg(abs(settled_mw - target_mw)) AS settled_mae_mw,
    round(live_mae_mw - settled_mae_mw, 9) AS leakage_mw
FROM (
    SELECT entity_type, region_id, max(time) AS time, arg_max(generation_mw, time) AS live_mw,
        max(time) + INTERVAL 30 MINUTE AS target_time
    FROM vintages WHERE generation_mw IS NOT NULL
    GROUP BY entity_type, region_id, captured_at_utc)
LEFT JOIN settled USING (entity_type, region_id, time)
LEFT JOIN (SELECT entity_type, region_id, time AS target_time, settled_mw AS target_mw FROM settled)
    USING (entity_type, region_id, target_time)
WHERE settled_mw + target_mw IS NOT NULL
GROUP BY entity_type, region_id
