WITH
-- include: latest_loads
SELECT * FROM (
    SELECT entity_type, region_id, time,
        unnest([
            if(generation_mw IS NULL, 'missing', NULL),
            if(generation_mw < 0, 'negative', NULL),
            if(generation_mw > installedcapacity_mwp, 'over_capacity', NULL),
            if(capacity_mwp <= 0, 'no_capacity', NULL),
            if(lcl_mw > ucl_mw, 'limits_crossed', NULL),
            if(generation_mw NOT BETWEEN lcl_mw AND ucl_mw, 'outside_limits', NULL)]) AS rule,
        generation_mw
    FROM periods)
WHERE rule IS NOT NULL
