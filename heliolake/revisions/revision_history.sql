WITH marked AS (
    SELECT *, row_number() OVER period = 1
        OR generation_mw IS DISTINCT FROM lag(generation_mw) OVER period AS opens
    FROM (SELECT DISTINCT * FROM vintages)
    WINDOW period AS (PARTITION BY entity_type, region_id, time ORDER BY captured_at_utc)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY entity_type, region_id, time ORDER BY captured_at_utc)::INT AS version
    FROM marked
)
SELECT entity_type, region_id, time, version, generation_mw, min(captured_at_utc) AS known_from,
    lead(min(captured_at_utc)) OVER (PARTITION BY entity_type, region_id, time ORDER BY version)
        AS known_to,
    count(*) AS captures
FROM numbered
GROUP BY entity_type, region_id, time, version, generation_mw
