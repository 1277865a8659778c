WITH requests AS (
    SELECT DISTINCT request_id, cacheable, list_position(statuses[1:5], 200) AS success,
        sha256(to_json({namespace: namespace, url: url, params: list_sort(params)})::VARCHAR)
            AS request_key
    FROM request_queue
),
judged AS (
    SELECT *,
        min(request_id) FILTER (cacheable AND success IS NOT NULL) OVER (PARTITION BY request_key)
            AS first_stored,
        cacheable AND first_stored < request_id AS hit
    FROM requests
)
SELECT request_id, request_key,
    CASE
        WHEN hit THEN 'hit'
        WHEN success IS NULL THEN 'failed'
        WHEN cacheable THEN 'stored'
        ELSE 'bypassed'
    END AS outcome,
    if(hit, 0, coalesce(success, 5)) AS calls,
    CASE WHEN hit THEN first_stored WHEN success IS NOT NULL THEN request_id END AS served_by
FROM judged
