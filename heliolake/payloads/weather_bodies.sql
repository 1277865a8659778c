-- The verdict on each successful weather reply, and the values and hours of the sound ones.
weather_documents AS (
    SELECT DISTINCT * EXCLUDE (body) REPLACE (coalesce(lead_days, 0) AS lead_days),
        if(json_valid(body), body, 'null')::JSON AS document
    FROM weather_replies WHERE status = 200
),
weather_members AS (
    SELECT reply_id, sent_as, cells, regexp_replace(sent_as, '_previous_day\d+$', '') AS variable
    FROM (
        SELECT reply_id, unnest(json_keys(document, '$.hourly')) AS sent_as,
            unnest(json_extract(document, '$.hourly.*')) AS cells
        FROM weather_documents)
),
weather_times AS (
    SELECT reply_id, position::INT AS position,
        if(regexp_full_match(label, '\d{4}-\d\d-\d\dT\d\d:\d\d'),
            try_strptime(label, '%Y-%m-%dT%H:%M'), NULL)::TIMESTAMPTZ AS time
    FROM (
        SELECT reply_id, unnest(labels) AS label, generate_subscripts(labels, 1) AS position
        FROM (SELECT *, document ->> '$.hourly.time[*]' AS labels FROM weather_documents))
),
weather_verdicts AS (
    SELECT * EXCLUDE (document),
        CASE
            WHEN json_type(document) <> 'OBJECT' THEN 'not_json_object'
            WHEN reply_id NOT IN (SELECT reply_id FROM weather_members) THEN 'no_hourly'
            WHEN NOT json_exists(document, '$.hourly.time') THEN 'no_time'
            WHEN reply_id IN (
                SELECT reply_id FROM weather_members GROUP BY reply_id
                HAVING bool_or(json_type(cells) IS DISTINCT FROM 'ARRAY')
                    OR count(DISTINCT json_array_length(cells)) > 1) THEN 'ragged'
            WHEN reply_id IN (
                SELECT reply_id FROM weather_members GROUP BY reply_id, variable
                HAVING count(*) > 1) THEN 'name_clash'
            WHEN reply_id IN (SELECT reply_id FROM weather_times WHERE time IS NULL) THEN 'bad_time'
            ELSE 'ok'
        END AS verdict,
        if(json_type(document) = 'OBJECT', list_sort(json_keys(document)), NULL) AS top_keys,
        json_array_length(document, '$.hourly.time')::INT AS length,
        try_cast((document -> '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
        try_cast((document -> '$.longitude')::VARCHAR AS DOUBLE) AS longitude
    FROM weather_documents
),
weather_values AS (
    SELECT reply_id, variable, position::INT AS position, try_cast(cell::VARCHAR AS DOUBLE) AS value
    FROM (
        SELECT reply_id, variable, unnest(list) AS cell, generate_subscripts(list, 1) AS position
        FROM (SELECT *, cells -> '$[*]' AS list FROM weather_members WHERE sent_as <> 'time'))
),
weather_rows AS (
    SELECT reply_id, position, source, lead_days, region_id, time, latitude, longitude, fetched_at,
        max(value) FILTER (variable = 'shortwave_radiation') AS shortwave_radiation,
        max(value) FILTER (variable = 'direct_radiation') AS direct_radiation,
        max(value) FILTER (variable = 'diffuse_radiation') AS diffuse_radiation,
        max(value) FILTER (variable = 'direct_normal_irradiance') AS direct_normal_irradiance,
        max(value) FILTER (variable = 'temperature_2m') AS temperature_2m,
        max(value) FILTER (variable = 'relative_humidity_2m') AS relative_humidity_2m,
        max(value) FILTER (variable = 'dew_point_2m') AS dew_point_2m,
        max(value) FILTER (variable = 'cloud_cover') AS cloud_cover,
        max(value) FILTER (variable = 'cloud_cover_low') AS cloud_cover_low,
        max(value) FILTER (variable = 'cloud_cover_mid') AS cloud_cover_mid,
        max(value) FILTER (variable = 'cloud_cover_high') AS cloud_cover_high,
        max(value) FILTER (variable = 'wind_speed_10m') AS wind_speed_10m,
        max(value) FILTER (variable = 'surface_pressure') AS surface_pressure,
        max(value) FILTER (variable = 'precipitation') AS precipitation,
        max(value) FILTER (variable = 'is_day') AS is_day
    FROM weather_verdicts
    JOIN weather_times USING (reply_id)
    LEFT JOIN weather_values USING (reply_id, position)
    WHERE verdict = 'ok'
    GROUP BY ALL
)
