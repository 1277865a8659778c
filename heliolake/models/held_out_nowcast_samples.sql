WITH captures AS (
    SELECT region_id, captured_at_utc, arg_max(generation_mw, time) AS known_mw
    FROM vintages WHERE entity_type = 'gsp' AND generation_mw IS NOT NULL GROUP BY ALL),
periods AS (
    SELECT * FROM generation_periods WHERE entity_type = 'gsp'
    QUALIFY row_number() OVER (PARTITION BY region_id, time ORDER BY fetched_at DESC) = 1),
hours AS (
    SELECT region_id, time AS hour FROM weather_hours WHERE source = 'historical_forecast'
    GROUP BY ALL HAVING arg_max_null(shortwave_radiation, fetched_at) IS NOT NULL)
SELECT region_id, captured_at_utc, time, capacity_mwp, known_mw, generation_mw AS actual_mw
FROM captures JOIN periods USING (region_id) JOIN hours USING (region_id)
WHERE capacity_mwp > 0 AND hour = date_trunc('hour', time) AND time >= captured_at_utc
    AND time < captured_at_utc + INTERVAL 3 HOUR AND captured_at_utc >= '2025-04-01'
