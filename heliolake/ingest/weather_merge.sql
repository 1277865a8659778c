WITH
-- include: weather_bodies
SELECT source, lead_days, region_id, time,
    shortwave_radiation, direct_radiation, diffuse_radiation, direct_normal_irradiance,
    temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover, cloud_cover_low,
    cloud_cover_mid, cloud_cover_high, wind_speed_10m, surface_pressure, precipitation,
    is_day,
    latitude, longitude, fetched_at
FROM (FROM weather_rows UNION ALL BY NAME FROM weather_hours)
QUALIFY row_number() OVER (
    PARTITION BY source, lead_days, region_id, time
    ORDER BY fetched_at DESC, reply_id DESC NULLS LAST, position DESC) = 1
