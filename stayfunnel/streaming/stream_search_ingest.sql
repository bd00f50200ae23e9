-- The ingested search table: one row per search_id, all columns unchanged.
SELECT DISTINCT * FROM search_log
