SELECT file_id, file_path, ${named_fields}
FROM (
    SELECT file_id, file_path, unnest(data_records) AS fields
    FROM (${parsed_files})
    WHERE is_current AND status = 'standard'
)
