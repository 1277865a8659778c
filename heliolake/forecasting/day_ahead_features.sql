WITH
-- include: latest_loads
,
lags AS (
    SELECT region_id, time + to_hours(24 * days) AS time,
        max(generation_mw) FILTER (days = 2) AS lag_2d_mw,
        max(generation_mw) FILTER (days = 7) AS lag_7d_mw,
        avg(generation_mw) AS recent_mean_mw
    FROM (SELECT *, unnest(generate_series(2, 8)) AS days FROM points)
    GROUP BY 1, 2
),
forecasts AS (
    SELECT * RENAME (time AS hour) FROM hours WHERE source = 'previous_runs' AND lead_days = 1
)
SELECT region_id, time, generation_mw AS target_mw, capacity_mwp,
    shortwave_radiation, direct_radiation, diffuse_radiation, direct_normal_irradiance,
    temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover, cloud_cover_low,
    cloud_cover_mid, cloud_cover_high, wind_speed_10m, surface_pressure, precipitation,
    is_day,
    (hour(time) * 2 + minute(time) // 30)::INT AS slot, dayofyear(time)::INT AS day_of_year,
    lag_2d_mw, lag_7d_mw, recent_mean_mw
FROM points LEFT JOIN forecasts USING (region_id, hour) LEFT JOIN lags USING (region_id, time)
