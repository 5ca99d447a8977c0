WITH trips AS (${valid_history}), levels AS (
    SELECT started.trip_id, started.trip_date, started.pickup, count(*) AS under_way
    FROM trips AS started
    JOIN trips AS other ON other.pickup <= started.pickup AND started.pickup < other.dropoff
    GROUP BY ALL
)
SELECT trip_date, count(*) AS trips_started, max(under_way) AS peak_trips,
    first(pickup ORDER BY under_way DESC, pickup) AS peak_at
FROM levels
GROUP BY trip_date
