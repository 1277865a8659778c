WITH answers AS (SELECT 'generation' AS dataset, * FROM generation_replies WHERE status = 200),
-- include: tabular_bodies
SELECT reply_id, position, field, spec_id, chunk_no, number AS number_value,
    if(number IS NULL AND kind = 'VARCHAR', text, NULL) AS text_value
FROM shapes JOIN cells USING (dataset, reply_id)
WHERE problem IS NULL
