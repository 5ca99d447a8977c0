-- Silver, with the time at which each trip first reached Bronze.
SELECT * EXCLUDE (first_received), ${derived_columns}, first_received
FROM (
    SELECT ${trip_columns}, make_timestamp(min(epoch_us(raw.received_at))) AS first_received
    FROM (${typed_bronze})
    WHERE ${is_complete}
    GROUP BY ALL
)
