WITH
-- include: weather_bodies
,
-- include: generation_bodies
,
usage AS (
    SELECT 'weather' AS dataset, reply_id, fetched_at, variable AS field
    FROM weather_members JOIN weather_documents USING (reply_id)
    UNION
    SELECT dataset, reply_id, fetched_at, name ->> '$'
    FROM (SELECT dataset, reply_id, fetched_at, unnest(head -> '$[*]') AS name FROM documents)
    WHERE json_type(name) = 'VARCHAR'
)
SELECT dataset, field, count(*) AS replies, count(*) / any_value(total) AS share,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM usage
JOIN (SELECT dataset, count(DISTINCT reply_id) AS total FROM usage GROUP BY ALL) USING (dataset)
GROUP BY dataset, field
