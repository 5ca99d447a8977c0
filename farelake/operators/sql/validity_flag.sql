SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    total_amount, is_valid
FROM (${silver_scan})
