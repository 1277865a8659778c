SELECT entity_type, region_id, time,
    period_end_utc, generation_mw, capacity_mwp, installedcapacity_mwp, lcl_mw, ucl_mw,
    site_count, updated_gmt, captured_at_utc
FROM vintages WHERE captured_at_utc <= TIMESTAMPTZ '2025-04-01 12:00:00Z'
QUALIFY row_number() OVER (
    PARTITION BY entity_type, region_id, time ORDER BY captured_at_utc DESC) = 1
