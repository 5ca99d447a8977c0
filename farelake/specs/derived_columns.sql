epoch(date_trunc('second', tpep_dropoff_datetime) - date_trunc('second', tpep_pickup_datetime)) / 60
    AS trip_duration_minutes,
CASE
    WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 11 THEN 'morning'
    WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 17 THEN 'afternoon'
    WHEN hour(tpep_pickup_datetime) BETWEEN 18 AND 22 THEN 'evening'
    ELSE 'late_night'
END AS day_part,
trip_duration_minutes > 0 AND passenger_count > 0
    AND trip_distance > 0 AND NOT isnan(trip_distance)
    AND total_amount > 0 AND NOT isnan(total_amount) AS is_valid,
year(tpep_pickup_datetime)::INTEGER AS "year",
month(tpep_pickup_datetime)::INTEGER AS "month"
