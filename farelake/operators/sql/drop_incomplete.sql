SELECT ${trip_columns} FROM (${typed_bronze}) WHERE ${is_complete}
