-- Merging leaves the same sales fact as rebuilding.
SELECT * FROM {warehouse_run}
