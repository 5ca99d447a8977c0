SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(changed_at)) AS changed_at,
    make_timestamp(epoch_us(tpep_pickup_datetime)) AS tpep_pickup_datetime,
    make_timestamp(epoch_us(tpep_dropoff_datetime)) AS tpep_dropoff_datetime
)
FROM trip_corrections
WHERE change_kind = 'delete' OR (change_kind = 'upsert' AND ${is_complete})
