SELECT dataset, spec_id, reason IS NULL AS valid, reason
FROM (
    SELECT 'weather' AS dataset, spec_id,
        CASE
            WHEN source = 'previous_runs' AND lead_days IS NULL THEN 'lead_missing'
            WHEN source = 'previous_runs' AND lead_days NOT BETWEEN 1 AND 7 THEN 'lead_out_of_range'
            WHEN source <> 'previous_runs' AND lead_days IS NOT NULL THEN 'lead_not_allowed'
            WHEN source = 'live_forecast' THEN NULL
            WHEN start_date IS NULL OR end_date IS NULL THEN 'dates_missing'
            WHEN start_date > end_date THEN 'range_reversed'
        END AS reason
    FROM weather_specs
    UNION ALL
    SELECT 'generation', spec_id, if(start_date > end_date, 'range_reversed', NULL)
    FROM generation_specs
)
