SELECT "year", "month", day_part,
    count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue,
    avg(trip_duration_minutes) AS avg_duration_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY "year", "month") AS share_of_month
FROM (${valid_history})
GROUP BY "year", "month", day_part
