WITH
-- include: spec_chunks
,
-- include: generation_bodies
SELECT spec_id, chunk_no, chunk_start, chunk_end, count(DISTINCT reply_id) AS replies,
    CASE
        WHEN use_cache IS FALSE THEN 'uncached'
        WHEN count(reply_id) = 0 THEN 'never_sent'
        WHEN bool_or(status = 200) THEN 'bad_body'
        ELSE 'failed'
    END AS reason
FROM chunks
LEFT JOIN generation_replies USING (spec_id, chunk_no)
LEFT JOIN (SELECT reply_id, verdict FROM verdicts WHERE dataset = 'generation') USING (reply_id)
GROUP BY spec_id, chunk_no, chunk_start, chunk_end, use_cache
HAVING use_cache IS FALSE OR bool_or(verdict = 'ok') IS NOT TRUE
