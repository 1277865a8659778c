WITH
-- include: latest_loads
,
scores AS (
    SELECT moved.region_id, shift_minutes, count(*) AS pairs,
        if(count(DISTINCT generation_mw) > 1 AND count(DISTINCT radiation) > 1,
            corr(generation_mw, radiation), NULL) AS correlation
    FROM (SELECT *, unnest([-60, -30, 0, 30, 60]) AS shift_minutes FROM points) AS moved
    JOIN truth ON truth.region_id = moved.region_id
        AND truth.hour = date_trunc('hour', time + to_minutes(shift_minutes))
    WHERE generation_mw IS NOT NULL
    GROUP BY ALL
)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
    PARTITION BY region_id
    ORDER BY round(correlation, 9) DESC NULLS LAST, abs(shift_minutes), shift_minutes) = 1
    AS is_best
FROM scores
