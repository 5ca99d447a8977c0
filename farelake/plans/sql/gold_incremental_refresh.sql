SELECT *,
    CASE WHEN trips_before = 0 THEN 'added' WHEN total_trips > trips_before THEN 'updated' ELSE 'kept' END
        AS "refresh"
FROM (
    SELECT tpep_pickup_datetime::DATE AS trip_date, ${daily_measures},
        count(*) FILTER (first_received < '2015-03-01') AS trips_before
    FROM (${received_silver})
    WHERE is_valid
    GROUP BY ALL
)
