-- No rows, the 16 typed raw columns.
SELECT * FROM trip_extracts WHERE false
