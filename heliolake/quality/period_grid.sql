-- Every half-hour from each region's first to its last, with the nearest figures on either side.
grid AS (
    SELECT entity_type, region_id, time, generation_mw, fetched_at IS NOT NULL AS has_row,
        last_value(if(generation_mw IS NULL, NULL, time) IGNORE NULLS) OVER back AS time_before,
        last_value(generation_mw IGNORE NULLS) OVER back AS mw_before,
        last_value(if(generation_mw IS NULL, NULL, time) IGNORE NULLS) OVER ahead AS time_after,
        last_value(generation_mw IGNORE NULLS) OVER ahead AS mw_after
    FROM (
        SELECT entity_type, region_id,
            unnest(generate_series(min(time), max(time), INTERVAL 30 MINUTE)) AS time
        FROM periods GROUP BY entity_type, region_id)
    LEFT JOIN periods USING (entity_type, region_id, time)
    WINDOW back AS (PARTITION BY entity_type, region_id ORDER BY time),
        ahead AS (PARTITION BY entity_type, region_id ORDER BY time DESC)
)
