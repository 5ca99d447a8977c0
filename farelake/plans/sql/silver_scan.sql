SELECT *, ${derived_columns} FROM (${history})
