WITH
-- include: generation_bodies
SELECT dataset, reply_id, verdict, top_keys, if(verdict = 'ok', length, NULL) AS row_count
FROM verdicts
