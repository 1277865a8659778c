-- The weather specs that break no rule.
valid_specs AS (
    SELECT * FROM weather_specs
    WHERE if(source = 'previous_runs', lead_days BETWEEN 1 AND 7, lead_days IS NULL)
        AND (source = 'live_forecast' OR start_date <= end_date)
)
