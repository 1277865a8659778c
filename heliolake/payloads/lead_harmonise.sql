WITH
-- include: weather_bodies
SELECT source, lead_days, sent_as, count(*) AS replies, variable,
    try_cast(regexp_extract(sent_as, '_previous_day(\d+)$', 1) AS INT) AS suffix_lead,
    coalesce(suffix_lead, 0) = lead_days AS lead_agrees
FROM weather_verdicts JOIN weather_members USING (reply_id)
WHERE verdict = 'ok' AND sent_as <> 'time'
GROUP BY source, lead_days, sent_as, variable
