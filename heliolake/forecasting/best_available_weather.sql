SELECT region_id, time, source, lead_days, fetched_at, shortwave_radiation, temperature_2m,
    cloud_cover
FROM weather_hours
WHERE shortwave_radiation IS NOT NULL AND (
    source = 'previous_runs'
    OR source = 'live_forecast' AND fetched_at <= date_trunc('day', time) - INTERVAL 15 HOUR)
QUALIFY row_number() OVER (
    PARTITION BY region_id, time ORDER BY source, lead_days, fetched_at DESC) = 1
