WITH
-- include: latest_loads
SELECT parent_id, source, lead_days, time, count(*) AS children,
    round(weighted_avg(shortwave_radiation, weight), 9) AS shortwave_radiation,
    round(weighted_avg(temperature_2m, weight), 9) AS temperature_2m,
    round(weighted_avg(cloud_cover, weight), 9) AS cloud_cover
FROM hours
JOIN (
    SELECT region_id, arg_max(capacity_mwp, time) AS weight
    FROM points WHERE capacity_mwp > 0 GROUP BY region_id) USING (region_id)
JOIN grid_regions USING (region_id)
WHERE entity_type = 'gsp' AND parent_id IS NOT NULL
GROUP BY parent_id, source, lead_days, time
