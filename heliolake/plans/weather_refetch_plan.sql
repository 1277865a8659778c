WITH
-- include: latest_loads
,
days AS (SELECT DISTINCT region_id, time::DATE AS day FROM points),
needed AS (
    SELECT 'era5' AS source, 0 AS lead_days, * FROM days
    UNION ALL
    SELECT 'previous_runs', 1, * FROM days WHERE day >= DATE '2024-01-01'
),
incomplete AS (
    SELECT source, lead_days, region_id, day, 24 - count(shortwave_radiation) AS missing,
        day - row_number() OVER (PARTITION BY source, region_id ORDER BY day)::INT AS island
    FROM needed
    LEFT JOIN (SELECT *, time::DATE AS day FROM hours) USING (source, lead_days, region_id, day)
    GROUP BY source, lead_days, region_id, day
    HAVING missing > 0
)
SELECT source, lead_days, region_id, min(day) AS start_date, max(day) AS end_date,
    sum(missing)::BIGINT AS missing_hours
FROM incomplete
GROUP BY source, lead_days, region_id, island
