SELECT trip_id,
    CASE
        WHEN copies = 0 THEN 'missing'
        WHEN NOT is_known THEN 'unexpected'
        WHEN differing_copies > 0 THEN 'changed'
        WHEN copies > 1 THEN 'duplicated'
    END AS problem,
    copies, differing_copies
FROM (
    SELECT coalesce(h.trip_id, e.trip_id) AS trip_id,
        count(h.trip_id) > 0 AS is_known,
        count(e.trip_id) AS copies,
        count(*) FILTER (h.trip_id = e.trip_id AND (
            h.tpep_pickup_datetime IS DISTINCT FROM e.tpep_pickup_datetime
            OR h.tpep_dropoff_datetime IS DISTINCT FROM e.tpep_dropoff_datetime
            OR h.passenger_count IS DISTINCT FROM e.passenger_count
            OR h.trip_distance IS DISTINCT FROM e.trip_distance
            OR h.total_amount IS DISTINCT FROM e.total_amount
        )) AS differing_copies
    FROM trip_history AS h
    FULL JOIN serving_extract AS e ON h.trip_id = e.trip_id
    GROUP BY 1
)
WHERE problem IS NOT NULL
