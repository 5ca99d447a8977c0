SELECT "year", "month", count(*) AS row_count, count(*) FILTER (is_valid) AS valid_trips
FROM (${silver_scan})
GROUP BY ALL
