SELECT file_path, ${named_fields}, nullif(array_to_string(unknown, ';'), '') AS other_fields
FROM (
    SELECT file_path,
        [line[list_position(header_names, name)] FOR name IN ${trip_column_names}] AS fields,
        [
            header_names[place] || '=' || line[place]
            FOR place IN generate_series(1, len(header_names))
            IF line[place] <> '' AND NOT list_contains(${trip_column_names}, header_names[place])
        ] AS unknown
    FROM (
        SELECT file_path, header_names, unnest(data_records) AS line
        FROM (${parsed_files})
        WHERE is_current AND status IN ('standard', 'drifted')
    )
)
