-- Every row of every usable region list.
answers AS (SELECT 'regions' AS dataset, * FROM region_replies),
-- include: tabular_bodies
,
listings AS (
    SELECT reply_id, position, entity_type,
        max(whole) FILTER (field = entity_type || '_id') AS region_id,
        max(text) FILTER (field = entity_type || '_name') AS region_name,
        max(whole) FILTER (field = 'pes_id' AND entity_type = 'gsp') AS parent_id,
        max(text) FILTER (field = 'pes_code') AS pes_code,
        fetched_at
    FROM shapes
    JOIN data_rows USING (dataset, reply_id)
    LEFT JOIN cells USING (dataset, reply_id, position)
    WHERE problem IS NULL
    GROUP BY reply_id, position, entity_type, fetched_at
)
