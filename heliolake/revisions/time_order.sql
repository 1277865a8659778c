SELECT entity_type, region_id,
    row_number() OVER (PARTITION BY entity_type, region_id ORDER BY time, captured_at_utc)
        AS position,
    time, captured_at_utc, generation_mw
FROM vintages
