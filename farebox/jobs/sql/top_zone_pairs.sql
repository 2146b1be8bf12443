-- The 20 busiest zone pairs of each pickup month, ties by ids ascending.
WITH c AS (
    SELECT date_trunc('month', CAST(pickup_datetime AS DATE))::DATE AS month_start,
           pu_location_id, do_location_id, COUNT(*) AS trip_count
    FROM staged
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month_start
        ORDER BY trip_count DESC, pu_location_id, do_location_id) AS INTEGER) AS rank
    FROM c
)
SELECT month_start, rank, pu_location_id, do_location_id, trip_count FROM r WHERE rank <= 20
