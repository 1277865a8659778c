WITH
-- include: latest_loads
SELECT source, lead_days, region_id, time, shortwave_radiation, temperature_2m, cloud_cover,
    precipitation / 2 AS precipitation
FROM hours
UNION ALL
SELECT source, lead_days, region_id, time + INTERVAL 30 MINUTE, now.shortwave_radiation,
    coalesce((now.temperature_2m + later.temperature_2m) / 2, now.temperature_2m),
    coalesce((now.cloud_cover + later.cloud_cover) / 2, now.cloud_cover),
    now.precipitation / 2
FROM hours AS now
LEFT JOIN (SELECT * REPLACE (time - INTERVAL 1 HOUR AS time) FROM hours) AS later
    USING (source, lead_days, region_id, time)
