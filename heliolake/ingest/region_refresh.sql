WITH
-- include: region_listings
,
listed AS (
    SELECT * FROM listings WHERE region_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity_type, region_id
        ORDER BY fetched_at DESC, reply_id DESC, position DESC) = 1
)
SELECT entity_type, region_id,
    if(reply_id IS NULL, stored.region_name, listed.region_name) AS region_name,
    if(reply_id IS NULL, stored.parent_id, listed.parent_id) AS parent_id,
    site_id, latitude, longitude,
    CASE
        WHEN stored.region_id IS NULL THEN 'added'
        WHEN reply_id IS NULL THEN 'unlisted'
        WHEN stored.region_name IS DISTINCT FROM listed.region_name
            OR stored.parent_id IS DISTINCT FROM listed.parent_id THEN 'changed'
        ELSE 'same'
    END AS change
FROM grid_regions AS stored FULL JOIN listed USING (entity_type, region_id)
