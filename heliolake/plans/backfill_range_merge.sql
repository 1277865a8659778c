WITH specs AS (SELECT * FROM generation_specs WHERE start_date <= end_date),
days AS (
    SELECT DISTINCT entity_type, region_id,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM specs
),
merged AS (
    SELECT entity_type, region_id, min(day) AS first_day, max(day) AS last_day
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY entity_type, region_id ORDER BY day)::INT
            AS island
        FROM days)
    GROUP BY entity_type, region_id, island
)
SELECT entity_type, region_id, first_day AS start_date, last_day AS end_date, count(*) AS specs,
    sum(ceil((specs.end_date - specs.start_date + 1) / 365))::BIGINT AS calls_before,
    ceil((last_day - first_day + 1) / 365)::BIGINT AS calls_after
FROM merged JOIN specs USING (entity_type, region_id)
WHERE specs.start_date BETWEEN first_day AND last_day
GROUP BY entity_type, region_id, first_day, last_day
