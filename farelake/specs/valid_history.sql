SELECT *,
    date_trunc('second', tpep_pickup_datetime) AS pickup,
    date_trunc('second', tpep_dropoff_datetime) AS dropoff,
    date_diff('second', pickup, dropoff) AS duration_seconds,
    pickup::DATE AS trip_date
FROM (${silver_scan})
WHERE is_valid
