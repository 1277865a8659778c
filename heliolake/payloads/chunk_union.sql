WITH
-- include: generation_bodies
SELECT spec_id, min(time) AS first_time, max(time) AS last_time,
    count(*) - count(DISTINCT (entity_type, region_id, time)) AS repeated_rows,
    count(*) AS row_count,
    count(generation_mw) AS generation_mw_values,
    count(capacity_mwp) AS capacity_mwp_values,
    count(installedcapacity_mwp) AS installedcapacity_mwp_values,
    count(lcl_mw) AS lcl_mw_values,
    count(ucl_mw) AS ucl_mw_values,
    count(site_count) AS site_count_values
FROM sound_rows WHERE dataset = 'generation'
GROUP BY spec_id
