SELECT entity_type, time, count(*) AS regions, sum(figure) AS generation_mw,
    min(captured) AS oldest_captured_at, max(captured) AS newest_captured_at
FROM (
    SELECT entity_type, region_id, time, arg_max(generation_mw, captured_at_utc) AS figure,
        max(captured_at_utc) AS captured
    FROM vintages WHERE generation_mw IS NOT NULL GROUP BY ALL)
GROUP BY ALL
