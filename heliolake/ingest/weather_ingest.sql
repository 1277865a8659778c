WITH
-- include: valid_weather_specs
,
-- include: weather_bodies
,
chosen AS (
    SELECT spec_id, min(reply_id) AS reply_id
    FROM weather_replies WHERE status = 200 AND attempt <= 5
    GROUP BY spec_id
)
SELECT spec_id, spec.source, coalesce(spec.lead_days, 0) AS lead_days, spec.region_id, time,
    shortwave_radiation, direct_radiation, diffuse_radiation, direct_normal_irradiance,
    temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover, cloud_cover_low,
    cloud_cover_mid, cloud_cover_high, wind_speed_10m, surface_pressure, precipitation,
    is_day,
    weather_rows.latitude, weather_rows.longitude
FROM valid_specs AS spec JOIN chosen USING (spec_id) JOIN weather_rows USING (reply_id)
