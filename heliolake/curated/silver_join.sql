WITH
-- include: latest_loads
SELECT source, lead_days, region_id, time, generation_mw, capacity_mwp, periods,
    shortwave_radiation, direct_radiation, diffuse_radiation, direct_normal_irradiance,
    temperature_2m, relative_humidity_2m, dew_point_2m, cloud_cover, cloud_cover_low,
    cloud_cover_mid, cloud_cover_high, wind_speed_10m, surface_pressure, precipitation,
    is_day
FROM hours
JOIN (
    SELECT region_id, hour AS time, avg(generation_mw) AS generation_mw,
        avg(capacity_mwp) AS capacity_mwp, count(generation_mw)::INT AS periods
    FROM points GROUP BY region_id, hour) USING (region_id, time)
