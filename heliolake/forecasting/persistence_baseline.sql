WITH
-- include: latest_loads
SELECT entity_type, region_id, strftime(time, '%Y-%m') AS month, count(*) AS periods,
    avg(abs(settled_mw - generation_mw)) AS mae_mw,
    sqrt(avg((settled_mw - generation_mw) ** 2)) AS rmse_mw,
    avg(if(capacity_mwp > 0, abs(settled_mw - generation_mw) / capacity_mwp, NULL))
        AS normalised_mae
FROM periods
JOIN (SELECT * REPLACE (time + INTERVAL 48 HOUR AS time) FROM settled)
    USING (entity_type, region_id, time)
WHERE generation_mw IS NOT NULL
GROUP BY ALL
