SELECT trip_id, tpep_pickup_datetime, "year", "month" FROM (${silver_scan})
