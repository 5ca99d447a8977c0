SELECT ${trip_columns},
    raw.source_file AS source_file,
    make_timestamp(epoch_us(raw.received_at)) AS received_at,
    len(${unreadable_columns})::INTEGER AS unreadable_values
FROM (${typed_bronze})
