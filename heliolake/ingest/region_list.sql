WITH
-- include: region_listings
SELECT * EXCLUDE (fetched_at) FROM listings
