WITH
-- include: latest_loads
,
captures AS (
    SELECT entity_type, region_id, captured_at_utc, max(time) AS known_time,
        arg_max(generation_mw, time) AS known_mw
    FROM vintages WHERE generation_mw IS NOT NULL GROUP BY ALL
)
SELECT periods.entity_type, periods.region_id, time, generation_mw AS target_mw, captured_at_utc,
    known_time, known_mw
FROM periods
LEFT JOIN captures ON captures.entity_type = periods.entity_type
    AND captures.region_id = periods.region_id
    AND captured_at_utc BETWEEN time - INTERVAL 24 HOUR AND time
QUALIFY row_number() OVER (
    PARTITION BY periods.entity_type, periods.region_id, time ORDER BY captured_at_utc DESC) = 1
