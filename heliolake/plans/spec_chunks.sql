-- The chunks of every generation spec.
chunks AS (
    SELECT spec_id, entity_type, region_id, extra_fields, use_cache,
        (days // 365 + 1)::INT AS chunk_no,
        start_date + days::INT AS chunk_start,
        least(start_date + days::INT + 364, end_date) AS chunk_end
    FROM (SELECT *, unnest(range(0, end_date - start_date + 1, 365)) AS days FROM generation_specs)
)
