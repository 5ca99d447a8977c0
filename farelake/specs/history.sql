SELECT * REPLACE (
    make_timestamp(epoch_us(tpep_pickup_datetime)) AS tpep_pickup_datetime,
    make_timestamp(epoch_us(tpep_dropoff_datetime)) AS tpep_dropoff_datetime
)
FROM trip_history
