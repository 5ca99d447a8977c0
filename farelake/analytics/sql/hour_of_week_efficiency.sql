SELECT isodow(pickup)::INTEGER AS weekday, hour(pickup)::INTEGER AS "hour",
    count(*) AS trips,
    sum(trip_distance) / (sum(duration_seconds) / 3600) AS overall_mph,
    median(trip_distance / (duration_seconds / 3600)) AS median_mph,
    sum(total_amount) / (sum(duration_seconds) / 3600) AS revenue_per_hour
FROM (${valid_history})
WHERE isfinite(trip_distance) AND isfinite(total_amount)
GROUP BY ALL
