WITH
-- include: weather_bodies
SELECT region_id, time, reply_id, fetched_at,
    shortwave_radiation, direct_radiation, diffuse_radiation, direct_normal_irradiance,
    temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover, cloud_cover_low,
    cloud_cover_mid, cloud_cover_high, wind_speed_10m, surface_pressure, precipitation,
    is_day
FROM weather_rows WHERE source = 'live_forecast'
QUALIFY row_number() OVER (
    PARTITION BY region_id, time ORDER BY fetched_at DESC, reply_id DESC, position DESC) = 1
