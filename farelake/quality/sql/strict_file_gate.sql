SELECT source_file,
    count(*) AS row_count,
    count(first_bad) AS unreadable_rows,
    arg_min(first_bad, list_position(${trip_column_names}, first_bad)) AS first_bad_column,
    count(first_bad) = 0 AS accepted
FROM (
    SELECT raw.source_file AS source_file, (${unreadable_columns})[1] AS first_bad
    FROM (${typed_bronze})
)
GROUP BY source_file
