SELECT "year" AS trip_year, "month" AS trip_month, is_valid, count(*) AS total_trips
FROM (${build_silver})
GROUP BY ALL
ORDER BY trip_year, trip_month
