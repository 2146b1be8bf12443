-- Early and late extraction runs together: the extracts as a multiset.
SELECT * FROM trip_extracts
