SELECT pickup_zone_id, "year", "month",
    count(*) AS trips,
    count(*) FILTER (is_valid) AS valid_trips,
    count(DISTINCT cab_id) FILTER (is_valid) AS cabs,
    coalesce(sum(total_amount) FILTER (is_valid AND isfinite(total_amount)), 0) AS revenue,
    median(trip_duration_minutes) FILTER (is_valid) AS median_minutes
FROM (${build_silver})
GROUP BY ALL
