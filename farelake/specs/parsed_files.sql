-- Each delivery with its header, the fields of its further lines, and its status.
SELECT *,
    row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, file_id DESC) = 1
        AS is_current,
    CASE
        WHEN NOT ends_with(lower(file_path), '.csv') THEN 'not_csv'
        WHEN header IS NULL THEN 'empty'
        WHEN header = ${trip_column_names} THEN 'standard'
        WHEN list_has_all(header_names, [
            'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
            'total_amount'
        ]) THEN 'drifted'
        ELSE 'unusable'
    END AS status
FROM (
    SELECT *,
        [lower(name) FOR name IN records[1]] AS header,
        [trim(lower(name), ' ') FOR name IN records[1]] AS header_names,
        records[2:] AS data_records
    FROM (
        SELECT *, [
            [trim(field, '"') FOR field IN regexp_extract_all(',' || line, ',("[^"]*"?|[^,]*)', 1)]
            FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
            IF regexp_matches(line, '[^[:space:]]')
        ] AS records
        FROM source_files
    )
)
