WITH lines AS (
    SELECT file_path, is_current, is_first, ${named_fields}
    FROM (
        SELECT file_path, is_current, is_first, unnest(data_records) AS fields
        FROM (
            SELECT *,
                row_number() OVER (PARTITION BY file_path ORDER BY delivered_at, file_id) = 1
                    AS is_first
            FROM (${parsed_files})
        )
        WHERE status = 'standard' AND (is_first OR is_current)
    )
), bronze_trips AS (FROM lines), trips AS (
    SELECT ${trip_columns},
        bool_or(raw.is_first) AS was_there,
        count(DISTINCT raw.file_path) FILTER (raw.is_current) AS files
    FROM (${typed_bronze})
    WHERE ${is_complete}
    GROUP BY ALL
)
SELECT ${trip_columns}, ${derived_columns},
    CASE WHEN files = 0 THEN 'withdrawn' WHEN was_there THEN 'kept' ELSE 'added' END AS change,
    files
FROM trips
