(
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL
    AND coalesce(NOT isnan(trip_distance) AND NOT isnan(total_amount), false)
)
