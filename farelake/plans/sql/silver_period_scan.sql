SELECT * FROM (${build_silver}) WHERE "year" = 2015 AND "month" = 1
