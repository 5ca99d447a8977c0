SELECT raw.* REPLACE (make_timestamp(epoch_us(raw.received_at)) AS received_at),
    failure[1] AS failed_column,
    CASE
        WHEN coalesce(failure[2], '') = '' THEN 'missing'
        WHEN regexp_full_match(failure[2], '[[:space:]]*NaN[[:space:]]*') THEN 'nan'
        ELSE 'unreadable'
    END AS reason
FROM (
    SELECT raw, CASE
        WHEN tpep_pickup_datetime IS NULL THEN ['tpep_pickup_datetime', raw.tpep_pickup_datetime]
        WHEN tpep_dropoff_datetime IS NULL THEN ['tpep_dropoff_datetime', raw.tpep_dropoff_datetime]
        WHEN passenger_count IS NULL THEN ['passenger_count', raw.passenger_count]
        WHEN trip_distance IS NULL OR isnan(trip_distance) THEN ['trip_distance', raw.trip_distance]
        ELSE ['total_amount', raw.total_amount]
    END AS failure
    FROM (${typed_bronze})
    WHERE NOT ${is_complete}
)
