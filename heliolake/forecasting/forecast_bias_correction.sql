WITH
-- include: latest_loads
SELECT region_id, lead_days, time, forecast,
    count(forecast - radiation) OVER history::INT AS history_days,
    coalesce(avg(forecast - radiation) OVER history, 0) AS bias,
    greatest(forecast - bias, 0) AS corrected
FROM (
    SELECT region_id, lead_days, time, time AS hour, shortwave_radiation AS forecast
    FROM hours WHERE source = 'previous_runs' AND shortwave_radiation IS NOT NULL)
LEFT JOIN truth USING (region_id, hour)
WINDOW history AS (
    PARTITION BY region_id, lead_days, hour(time) ORDER BY time
    RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND INTERVAL 8 DAY PRECEDING)
