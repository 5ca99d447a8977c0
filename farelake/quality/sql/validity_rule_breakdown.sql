SELECT "year", "month", vendorid,
    count(*) AS trips,
    count(*) FILTER (NOT is_valid) AS invalid_trips,
    count(*) FILTER (failed[1]) AS bad_duration,
    count(*) FILTER (failed[2]) AS bad_passengers,
    count(*) FILTER (failed[3]) AS bad_distance,
    count(*) FILTER (failed[4]) AS bad_total,
    count(*) FILTER (list_sum(failed::INTEGER[]) >= 2) AS several_rules
FROM (
    SELECT *, [
        trip_duration_minutes <= 0,
        passenger_count <= 0,
        trip_distance <= 0 OR isnan(trip_distance),
        total_amount <= 0 OR isnan(total_amount)
    ] AS failed
    FROM (${silver_scan})
)
GROUP BY ALL
