-- Compaction keeps every works row with its multiplicity.
SELECT * FROM works
