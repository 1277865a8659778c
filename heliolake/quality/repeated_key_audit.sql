SELECT dataset, kind, lead_days, region_id, time, count(*) AS row_count,
    count(DISTINCT fetched_at) AS loads, count(DISTINCT figures) AS versions,
    max(fetched_at) AS last_fetched_at
FROM (
    SELECT 'weather' AS dataset, source AS kind, lead_days, region_id, time, fetched_at, [
    shortwave_radiation, direct_radiation, diffuse_radiation, direct_normal_irradiance,
    temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover, cloud_cover_low,
    cloud_cover_mid, cloud_cover_high, wind_speed_10m, surface_pressure, precipitation,
    is_day
    ] AS figures
    FROM weather_hours
    UNION ALL
    SELECT 'generation', entity_type, 0, region_id, time, fetched_at,
        [generation_mw, capacity_mwp, installedcapacity_mwp, lcl_mw, ucl_mw, site_count]
    FROM generation_periods)
GROUP BY ALL
HAVING count(*) > 1
