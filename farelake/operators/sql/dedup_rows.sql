SELECT DISTINCT ${trip_columns} FROM (${typed_bronze})
