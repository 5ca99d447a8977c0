SELECT * FROM (${build_silver}) WHERE is_valid
