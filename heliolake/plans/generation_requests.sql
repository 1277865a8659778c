WITH
-- include: spec_chunks
SELECT spec_id, chunk_no, chunk_start, chunk_end,
    url || '/' || entity_type || '/' || region_id AS url,
    chunk_start || 'T00:00:00Z' AS start_param,
    chunk_end || 'T23:59:59Z' AS end_param,
    CASE
        WHEN extra_fields IS NULL
            THEN 'capacity_mwp,installedcapacity_mwp,lcl_mw,ucl_mw,site_count,updated_gmt'
        WHEN len(extra_fields) > 0 THEN array_to_string(extra_fields, ',')
    END AS extra_fields,
    use_cache IS NOT FALSE AS cacheable
FROM chunks JOIN endpoints ON service = 'generation'
