WITH
-- include: weather_bodies
,
-- include: generation_bodies
,
loaded AS (
    SELECT 'weather' AS dataset, spec_id, reply_id, position
    FROM weather_verdicts JOIN weather_times USING (reply_id) WHERE verdict = 'ok'
    UNION ALL
    SELECT dataset, spec_id, reply_id, position FROM sound_rows WHERE dataset = 'generation'
),
stored AS (
    SELECT 'weather' AS dataset, reply_id, position, variable AS field,
        value IS NOT NULL AS is_filled, value AS number
    FROM weather_values
    UNION ALL
    SELECT dataset, reply_id, position, field,
        CASE
            WHEN field = 'updated_gmt' THEN instant IS NOT NULL
            WHEN field IN ('generation_mw', 'capacity_mwp', 'installedcapacity_mwp', 'lcl_mw',
                'ucl_mw', 'site_count') THEN number IS NOT NULL
            ELSE text IS NOT NULL
        END,
        if(field = 'updated_gmt', NULL, number)
    FROM cells JOIN shapes USING (dataset, reply_id)
    WHERE field NOT IN ('datetime_gmt', entity_type || '_id')
)
SELECT dataset, spec_id, field, row_count, count_if(is_filled)::BIGINT AS filled,
    round(sum(number), 6) AS total
FROM loaded
JOIN stored USING (dataset, reply_id, position)
JOIN (SELECT dataset, spec_id, count(*) AS row_count FROM loaded GROUP BY ALL) USING (dataset, spec_id)
GROUP BY ALL
