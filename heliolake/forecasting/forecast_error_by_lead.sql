WITH
-- include: latest_loads
,
readings AS (
    FROM hours UNPIVOT (value FOR variable IN (
    shortwave_radiation, direct_radiation, diffuse_radiation, direct_normal_irradiance,
    temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover, cloud_cover_low,
    cloud_cover_mid, cloud_cover_high, wind_speed_10m, surface_pressure, precipitation,
    is_day))
)
SELECT source, lead_days, variable, count(*) AS pairs, round(avg(value - actual), 9) AS bias,
    avg(abs(value - actual)) AS mae, sqrt(avg((value - actual) ** 2)) AS rmse
FROM readings
JOIN (SELECT region_id, time, variable, value AS actual FROM readings WHERE source = 'era5')
    USING (region_id, time, variable)
WHERE source <> 'era5'
GROUP BY ALL
