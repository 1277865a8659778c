WITH
-- include: spec_chunks
,
-- include: generation_bodies
,
chosen AS (
    SELECT spec_id, min(reply_id) FILTER (status = 200 AND attempt <= 5) AS reply_id
    FROM chunks LEFT JOIN generation_replies USING (spec_id, chunk_no)
    GROUP BY spec_id, chunk_no
),
complete AS (
    SELECT spec_id, reply_id FROM chosen LEFT JOIN verdicts USING (spec_id, reply_id)
    QUALIFY bool_and(verdict IS NOT DISTINCT FROM 'ok') OVER (PARTITION BY spec_id)
)
SELECT spec_id, entity_type, region_id, time,
    period_end_utc, generation_mw, capacity_mwp, installedcapacity_mwp, lcl_mw, ucl_mw,
    site_count, updated_gmt
FROM complete JOIN sound_rows USING (spec_id, reply_id)
