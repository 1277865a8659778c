-- Given answers(dataset, reply_id, entity_type, body): the shape of each, and the cells of tables.
documents AS (
    SELECT *,
        if(json_exists(document, '$.meta'), document -> '$.meta', document -> '$.Meta') AS head
    FROM (
        SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, 'null')::JSON AS document
        FROM answers)
),
data_rows AS (
    SELECT dataset, reply_id, head, unnest(list) AS cells,
        generate_subscripts(list, 1)::INT AS position
    FROM (SELECT *, document -> '$.data[*]' AS list FROM documents)
),
shapes AS (
    SELECT * EXCLUDE (document, head),
        CASE
            WHEN json_type(document) <> 'OBJECT' THEN 'not_json_object'
            WHEN json_type(head) IS DISTINCT FROM 'ARRAY' THEN 'no_header'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            WHEN (dataset, reply_id) IN (
                SELECT (dataset, reply_id) FROM data_rows
                WHERE json_type(cells) IS DISTINCT FROM 'ARRAY'
                    OR json_array_length(cells) <> json_array_length(head)) THEN 'ragged'
        END AS problem,
        if(json_type(document) = 'OBJECT', list_sort(json_keys(document)), NULL) AS top_keys,
        json_array_length(document, '$.data')::INT AS length
    FROM documents
),
cells AS (
    SELECT *,
        if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            try_cast(text AS DOUBLE), NULL) AS number,
        if(number = floor(number), try_cast(number AS BIGINT), NULL) AS whole,
        if(regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
            try_strptime(text, '%Y-%m-%dT%H:%M:%SZ'), NULL)::TIMESTAMPTZ AS instant
    FROM (
        SELECT dataset, reply_id, position, unnest(head ->> '$[*]') AS field,
            unnest(cells ->> '$[*]') AS text, unnest(json_type(cells, '$[*]')) AS kind
        FROM data_rows)
)
