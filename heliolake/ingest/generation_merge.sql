WITH
-- include: generation_bodies
SELECT entity_type, region_id, time,
    period_end_utc, generation_mw, capacity_mwp, installedcapacity_mwp, lcl_mw, ucl_mw,
    site_count, updated_gmt, fetched_at
FROM (FROM sound_rows WHERE dataset = 'generation' UNION ALL BY NAME FROM generation_periods)
QUALIFY row_number() OVER (
    PARTITION BY entity_type, region_id, time
    ORDER BY fetched_at DESC, reply_id DESC NULLS LAST, position DESC) = 1
