-- Yellow and green rows concatenated by column name.
SELECT * FROM yellow_tripdata
UNION ALL BY NAME
SELECT * FROM green_tripdata
