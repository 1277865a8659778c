WITH
-- include: latest_loads
,
marked AS (
    SELECT *, row_number() OVER (PARTITION BY entity_type, region_id ORDER BY time)
        - row_number() OVER (
            PARTITION BY entity_type, region_id, installedcapacity_mwp ORDER BY time) AS island
    FROM periods WHERE installedcapacity_mwp IS NOT NULL
)
SELECT entity_type, region_id, min(time) AS valid_from, lead(min(time)) OVER region AS valid_to,
    installedcapacity_mwp,
    installedcapacity_mwp - lag(installedcapacity_mwp) OVER region AS change_mwp,
    count(*) AS periods
FROM marked
GROUP BY entity_type, region_id, installedcapacity_mwp, island
WINDOW region AS (PARTITION BY entity_type, region_id ORDER BY min(time))
