WITH
-- include: latest_loads
SELECT entity_type, floor(epoch(captured_at_utc - period_end_utc) / 3600)::INT AS age_hours,
    count(*) AS samples, avg(generation_mw - settled_mw) AS bias_mw,
    avg(abs(generation_mw - settled_mw)) AS mae_mw,
    sqrt(avg((generation_mw - settled_mw) ** 2)) AS rmse_mw,
    avg((generation_mw = settled_mw)::INT) AS settled_share
FROM (SELECT DISTINCT * FROM vintages WHERE generation_mw IS NOT NULL)
JOIN settled USING (entity_type, region_id, time)
GROUP BY ALL
