WITH
-- include: generation_bodies
SELECT entity_type, region_id, strftime(time, '%Y-%m') AS month, count(*) AS row_count,
    min(time) AS first_time, max(time) AS last_time, sum(generation_mw) AS generation_sum, replaced
FROM (
    SELECT *, true AS replaced FROM sound_rows WHERE dataset = 'generation'
    UNION ALL BY NAME
    SELECT *, false AS replaced FROM generation_periods)
GROUP BY entity_type, region_id, month, replaced
QUALIFY replaced = bool_or(replaced) OVER (PARTITION BY entity_type, region_id, month)
