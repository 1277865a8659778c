WITH
-- include: latest_loads
SELECT parent.region_id, parent.time, parent.generation_mw AS parent_mw,
    count(child.region_id) AS children, count(points.generation_mw) AS reporting,
    sum(points.generation_mw) AS children_mw,
    round(parent.generation_mw - sum(points.generation_mw), 6) AS difference_mw
FROM periods AS parent
LEFT JOIN grid_regions AS child ON child.entity_type = 'gsp' AND child.parent_id = parent.region_id
LEFT JOIN points ON points.region_id = child.region_id AND points.time = parent.time
WHERE parent.entity_type = 'pes'
GROUP BY parent.region_id, parent.time, parent.generation_mw
