WITH
-- include: valid_weather_specs
SELECT spec_id, namespace, url, latitude, longitude,
    coalesce(array_to_string(
        [name || if(source = 'previous_runs', '_previous_day' || lead_days, '')
            FOR name IN coalesce(variables, [
                'shortwave_radiation', 'direct_radiation', 'diffuse_radiation',
                'direct_normal_irradiance', 'temperature_2m', 'relative_humidity_2m',
                'dew_point_2m', 'cloud_cover', 'cloud_cover_low', 'cloud_cover_mid',
                'cloud_cover_high', 'wind_speed_10m', 'surface_pressure', 'precipitation',
                'is_day'])],
        ','), '') AS hourly,
    'UTC' AS timezone,
    if(source = 'live_forecast', NULL, start_date::VARCHAR) AS start_date,
    if(source = 'live_forecast', NULL, end_date::VARCHAR) AS end_date,
    if(source = 'live_forecast', coalesce(forecast_days, 3), NULL) AS forecast_days,
    source <> 'live_forecast' AND use_cache IS NOT FALSE AS cacheable
FROM valid_specs LEFT JOIN endpoints ON service = source
