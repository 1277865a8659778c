WITH
-- include: spec_chunks
SELECT spec_id, chunk_no, entity_type, region_id, chunk_start, chunk_end FROM chunks
