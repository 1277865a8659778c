WITH
-- include: latest_loads
SELECT entity_type, time, count(generation_mw) AS regions, sum(generation_mw) AS generation_mw,
    sum(generation_mw) FILTER (usable) / sum(capacity_mwp) FILTER (usable) AS capacity_factor
FROM (SELECT *, generation_mw IS NOT NULL AND capacity_mwp > 0 AS usable FROM periods)
GROUP BY entity_type, time
