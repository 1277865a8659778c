-- The latest load of every period and hour, and the slices of them that many jobs share.
periods AS (
    SELECT * FROM generation_periods
    QUALIFY row_number() OVER (
        PARTITION BY entity_type, region_id, time ORDER BY fetched_at DESC) = 1
),
hours AS (
    SELECT * FROM weather_hours
    QUALIFY row_number() OVER (
        PARTITION BY source, lead_days, region_id, time ORDER BY fetched_at DESC) = 1
),
points AS (
    SELECT *, date_trunc('hour', time) AS hour FROM periods WHERE entity_type = 'gsp'
),
truth AS (
    SELECT region_id, time AS hour, shortwave_radiation AS radiation
    FROM hours WHERE source = 'era5' AND shortwave_radiation IS NOT NULL
),
settled AS (
    SELECT entity_type, region_id, time, generation_mw AS settled_mw
    FROM periods WHERE generation_mw IS NOT NULL
)
