vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
total_amount
