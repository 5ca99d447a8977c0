SELECT *, ${derived_columns} FROM (${dedup_rows}) WHERE ${is_complete}
