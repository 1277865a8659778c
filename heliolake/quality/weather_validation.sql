WITH
-- include: latest_loads
SELECT source, lead_days, region_id, variable, count(*) AS hours,
    count(*) - count(value) AS null_count,
    count(*) FILTER (NOT CASE
        WHEN variable LIKE '%radia%' THEN value BETWEEN 0 AND 1500
        WHEN variable IN ('temperature_2m', 'dew_point_2m') THEN value BETWEEN -90 AND 60
        WHEN variable = 'surface_pressure' THEN value BETWEEN 300 AND 1100
        WHEN variable IN ('wind_speed_10m', 'precipitation') THEN value >= 0
        WHEN variable = 'is_day' THEN value IN (0, 1)
        ELSE value BETWEEN 0 AND 100
    END) AS out_of_range,
    min(value) AS min_value, max(value) AS max_value
FROM hours UNPIVOT INCLUDE NULLS (value FOR variable IN (
    shortwave_radiation, direct_radiation, diffuse_radiation, direct_normal_irradiance,
    temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover, cloud_cover_low,
    cloud_cover_mid, cloud_cover_high, wind_speed_10m, surface_pressure, precipitation,
    is_day))
GROUP BY source, lead_days, region_id, variable
