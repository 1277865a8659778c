SELECT entity_type, region_id, time,
    min(captured_at_utc) AS first_captured_at, arg_min(generation_mw, captured_at_utc) AS first_mw,
    max(captured_at_utc) AS latest_captured_at,
    arg_max(generation_mw, captured_at_utc) AS latest_mw,
    round(latest_mw - first_mw, 6) AS change_mw
FROM vintages WHERE generation_mw IS NOT NULL
GROUP BY entity_type, region_id, time
HAVING abs(change_mw) >= 1
