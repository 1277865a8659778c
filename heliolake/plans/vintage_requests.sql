SELECT entity_type, region_id, capture_at,
    url || '/' || entity_type || '/' || region_id AS url,
    strftime(capture_at - INTERVAL 24 HOUR, '%Y-%m-%dT%H:%M:%SZ') AS start_param,
    strftime(capture_at, '%Y-%m-%dT%H:%M:%SZ') AS end_param,
    'capacity_mwp,installedcapacity_mwp,lcl_mw,ucl_mw,site_count,updated_gmt' AS extra_fields,
    false AS cacheable
FROM (
    SELECT *, TIMESTAMPTZ '2025-03-30 00:00:00Z' + to_minutes(30 * unnest(range(48))) AS capture_at
    FROM grid_regions)
JOIN endpoints ON service = 'generation'
