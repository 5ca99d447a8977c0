SELECT trip_id, tpep_pickup_datetime, day_part FROM (${silver_scan})
