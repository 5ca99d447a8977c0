vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
pickup_longitude, pickup_latitude, ratecodeid, store_and_fwd_flag, dropoff_longitude,
dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
improvement_surcharge, total_amount, cab_id, pickup_zone_id, dropoff_zone_id, driver_note
