SELECT captures.region_id, captures.time, captured_at_utc, generation_mw, capacity_mwp,
    fetched_at AS forecast_fetched_at, shortwave_radiation, temperature_2m, cloud_cover
FROM vintages AS captures
LEFT JOIN weather_hours AS live ON source = 'live_forecast'
    AND live.region_id = captures.region_id
    AND live.time = date_trunc('hour', captures.time)
    AND fetched_at <= captured_at_utc
WHERE entity_type = 'gsp'
QUALIFY row_number() OVER (
    PARTITION BY captures.region_id, captures.time, captured_at_utc ORDER BY fetched_at DESC) = 1
