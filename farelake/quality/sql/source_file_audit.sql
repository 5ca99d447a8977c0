SELECT file_id, file_path, is_current,
    min(file_id) OVER (PARTITION BY file_text) AS first_identical_id,
    status,
    len(readable) AS data_lines,
    len([1 FOR fields IN readable IF len(fields) < len(header)]) AS short_lines,
    len([1 FOR fields IN readable IF len(fields) > len(header)]) AS long_lines
FROM (
    SELECT *, if(status IN ('standard', 'drifted'), data_records, NULL) AS readable
    FROM (${parsed_files})
)
