SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration_minutes
FROM (${silver_scan})
