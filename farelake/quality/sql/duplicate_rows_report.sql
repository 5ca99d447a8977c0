SELECT ${trip_columns},
    count(*) AS copies,
    count(DISTINCT raw.source_file) AS files,
    make_timestamp(min(epoch_us(raw.received_at))) AS first_received_at,
    make_timestamp(max(epoch_us(raw.received_at))) AS last_received_at
FROM (${typed_bronze})
GROUP BY ALL
HAVING copies > 1
