WITH
-- include: generation_bodies
SELECT reply_id, entity_type, region_id, time,
    period_end_utc, generation_mw, capacity_mwp, installedcapacity_mwp, lcl_mw, ucl_mw,
    site_count, updated_gmt, fetched_at AS captured_at_utc
FROM sound_rows WHERE dataset = 'vintage'
