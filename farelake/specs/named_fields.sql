nullif(fields[1], '') AS vendorid,
nullif(fields[2], '') AS tpep_pickup_datetime,
nullif(fields[3], '') AS tpep_dropoff_datetime,
nullif(fields[4], '') AS passenger_count,
nullif(fields[5], '') AS trip_distance,
nullif(fields[6], '') AS pickup_longitude,
nullif(fields[7], '') AS pickup_latitude,
nullif(fields[8], '') AS ratecodeid,
nullif(fields[9], '') AS store_and_fwd_flag,
nullif(fields[10], '') AS dropoff_longitude,
nullif(fields[11], '') AS dropoff_latitude,
nullif(fields[12], '') AS payment_type,
nullif(fields[13], '') AS fare_amount,
nullif(fields[14], '') AS extra,
nullif(fields[15], '') AS mta_tax,
nullif(fields[16], '') AS tip_amount,
nullif(fields[17], '') AS tolls_amount,
nullif(fields[18], '') AS improvement_surcharge,
nullif(fields[19], '') AS total_amount,
nullif(fields[20], '') AS cab_id,
nullif(fields[21], '') AS pickup_zone_id,
nullif(fields[22], '') AS dropoff_zone_id,
nullif(fields[23], '') AS driver_note
