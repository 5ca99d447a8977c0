SELECT 'silver_trips' AS table_name, "year", "month",
    count(*) AS row_count, count(*) FILTER (is_valid) AS valid_trips
FROM (${build_silver})
GROUP BY ALL
UNION ALL
SELECT 'daily_trip_summary', year(trip_date)::INTEGER, month(trip_date)::INTEGER,
    count(*), sum(total_trips)::BIGINT
FROM (${daily_trip_summary})
GROUP BY ALL
