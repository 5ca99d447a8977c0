WITH bronze_trips AS (
    SELECT ${named_fields}, nullif(array_to_string(texts, ';'), '') AS text_columns
    FROM (
        SELECT [line[list_position(header_names, name)] FOR name IN ${trip_column_names}] AS fields,
            [
                name || '=' || line[list_position(header_names, name)]
                FOR name IN list_sort(list_distinct(header_names))
                IF line[list_position(header_names, name)] <> ''
                    AND NOT list_contains(typed_names, name)
                    AND name NOT IN (
                        '', 'trip_duration_minutes', 'day_part', 'is_valid', 'year', 'month'
                    )
            ] AS texts
        FROM (
            SELECT header_names, regexp_extract_all('${typed_columns}', '\w+') AS typed_names,
                unnest(data_records) AS line
            FROM (${parsed_files})
            WHERE is_current AND status <> 'not_csv' AND list_has_all(header_names, typed_names)
        )
    )
), trips AS (
    SELECT DISTINCT ${typed_columns}, raw.text_columns FROM (${typed_bronze}) WHERE ${is_complete}
)
SELECT ${typed_columns}, ${derived_columns}, text_columns FROM trips
