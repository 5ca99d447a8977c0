count(*) AS total_trips,
sum(passenger_count)::BIGINT AS total_passengers,
coalesce(sum(trip_distance) FILTER (isfinite(trip_distance)), 0) AS total_distance,
coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_revenue,
avg(trip_duration_minutes) AS avg_duration_minutes
