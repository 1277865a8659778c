-- The verdict on each successful generation or capture reply, and the rows of the sound ones.
answers AS (
    SELECT 'generation' AS dataset, reply_id, spec_id, chunk_no, entity_type, fetched_at, body
    FROM generation_replies WHERE status = 200
    UNION ALL
    SELECT 'vintage', reply_id, NULL, NULL, entity_type, captured_at_utc, body
    FROM capture_replies WHERE status = 200
),
-- include: tabular_bodies
,
typed_rows AS (
    SELECT dataset, reply_id, position, spec_id, entity_type, fetched_at,
        max(whole) FILTER (field = entity_type || '_id') AS region_id,
        max(instant) FILTER (field = 'datetime_gmt') - INTERVAL 30 MINUTE AS time,
        max(instant) FILTER (field = 'datetime_gmt') AS period_end_utc,
        max(number) FILTER (field = 'generation_mw') AS generation_mw,
        max(number) FILTER (field = 'capacity_mwp') AS capacity_mwp,
        max(number) FILTER (field = 'installedcapacity_mwp') AS installedcapacity_mwp,
        max(number) FILTER (field = 'lcl_mw') AS lcl_mw,
        max(number) FILTER (field = 'ucl_mw') AS ucl_mw,
        max(number) FILTER (field = 'site_count') AS site_count,
        max(instant) FILTER (field = 'updated_gmt') AS updated_gmt
    FROM shapes
    JOIN data_rows USING (dataset, reply_id)
    LEFT JOIN cells USING (dataset, reply_id, position)
    GROUP BY dataset, reply_id, position, spec_id, entity_type, fetched_at
),
verdicts AS (
    SELECT *,
        coalesce(problem, CASE WHEN bad_id THEN 'bad_id' WHEN bad_time THEN 'bad_time' END, 'ok')
            AS verdict
    FROM shapes
    LEFT JOIN (
        SELECT dataset, reply_id, bool_or(region_id IS NULL) AS bad_id,
            bool_or(time IS NULL) AS bad_time
        FROM typed_rows GROUP BY ALL) USING (dataset, reply_id)
),
sound_rows AS (
    SELECT * FROM typed_rows
    SEMI JOIN (SELECT * FROM verdicts WHERE verdict = 'ok') USING (dataset, reply_id)
)
