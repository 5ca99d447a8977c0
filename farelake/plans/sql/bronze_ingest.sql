SELECT file_path, strlen(file_text) AS size_bytes, sha256(file_text) AS sha256
FROM source_files
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, file_id DESC) = 1
