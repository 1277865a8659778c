WITH
-- include: latest_loads
SELECT entity_type, region_id,
    if(captured_at_utc <= period_end_utc + INTERVAL 3 HOUR, 'early', 'later') AS stage,
    count(*) AS samples,
    count(*) FILTER (settled_mw < lcl_mw) AS below,
    count(*) FILTER (settled_mw > ucl_mw) AS above,
    (samples - below - above) / samples AS coverage,
    avg(ucl_mw - lcl_mw) AS mean_width_mw
FROM (SELECT DISTINCT * FROM vintages WHERE lcl_mw <= ucl_mw)
JOIN settled USING (entity_type, region_id, time)
GROUP BY entity_type, region_id, stage
