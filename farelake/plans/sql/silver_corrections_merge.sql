SELECT * EXCLUDE (last_correction_id), ${derived_columns} FROM (${stream_apply_corrections})
