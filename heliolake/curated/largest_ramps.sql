WITH
-- include: latest_loads
SELECT entity_type, region_id,
    row_number() OVER (PARTITION BY entity_type, region_id ORDER BY abs(ramp_mw) DESC, time)::INT
        AS ramp_rank,
    time, from_mw, to_mw, ramp_mw
FROM (
    SELECT *, settled_mw AS to_mw, round(settled_mw - from_mw, 6) AS ramp_mw
    FROM settled
    JOIN (
        SELECT entity_type, region_id, time + INTERVAL 30 MINUTE AS time, settled_mw AS from_mw
        FROM settled) USING (entity_type, region_id, time))
QUALIFY ramp_rank <= 10
