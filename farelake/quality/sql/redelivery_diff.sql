WITH pairs AS (
    SELECT file_id, file_path,
        lag(file_id) OVER (PARTITION BY file_path ORDER BY delivered_at, file_id) AS previous_file_id
    FROM source_files
    QUALIFY previous_file_id IS NOT NULL
), bags AS (
    SELECT file_id, line, count(*) AS occurrences
    FROM (
        SELECT file_id,
            unnest(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')) AS line
        FROM source_files
    )
    WHERE line <> ''
    GROUP BY ALL
), sizes AS (
    SELECT file_id, sum(occurrences) AS line_count FROM bags GROUP BY ALL
), shared AS (
    SELECT pairs.file_id, sum(least(newer.occurrences, older.occurrences)) AS kept
    FROM pairs
    JOIN bags AS newer ON newer.file_id = pairs.file_id
    JOIN bags AS older ON older.file_id = pairs.previous_file_id AND older.line = newer.line
    GROUP BY ALL
)
SELECT pairs.*,
    coalesce(kept, 0)::BIGINT AS lines_kept,
    coalesce(newer.line_count, 0)::BIGINT - lines_kept AS lines_added,
    coalesce(older.line_count, 0)::BIGINT - lines_kept AS lines_removed
FROM pairs
LEFT JOIN shared ON shared.file_id = pairs.file_id
LEFT JOIN sizes AS newer ON newer.file_id = pairs.file_id
LEFT JOIN sizes AS older ON older.file_id = pairs.previous_file_id
