-- The stream ends with the same table as one batch over all replies.
-- include: vintage_capture
