SELECT * EXCLUDE (file_id) FROM (${stream_bronze_files})
