WITH
-- include: generation_bodies
SELECT * EXCLUDE (dataset, spec_id, fetched_at) FROM sound_rows WHERE dataset = 'generation'
