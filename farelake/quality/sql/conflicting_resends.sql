SELECT * EXCLUDE (varieties),
    array_to_string(list_where(${trip_column_names}, [n > 1 FOR n IN varieties]), ',')
        AS differing_columns
FROM (
    SELECT cab_id, tpep_pickup_datetime,
        count(*) AS versions, min(total_amount) AS min_total, max(total_amount) AS max_total,
        [
            count(DISTINCT [vendorid]), 1, count(DISTINCT [tpep_dropoff_datetime]),
            count(DISTINCT [passenger_count]), count(DISTINCT [trip_distance]),
            count(DISTINCT [pickup_longitude]), count(DISTINCT [pickup_latitude]),
            count(DISTINCT [ratecodeid]), count(DISTINCT [store_and_fwd_flag]),
            count(DISTINCT [dropoff_longitude]), count(DISTINCT [dropoff_latitude]),
            count(DISTINCT [payment_type]), count(DISTINCT [fare_amount]), count(DISTINCT [extra]),
            count(DISTINCT [mta_tax]), count(DISTINCT [tip_amount]), count(DISTINCT [tolls_amount]),
            count(DISTINCT [improvement_surcharge]), count(DISTINCT [total_amount]), 1,
            count(DISTINCT [pickup_zone_id]), count(DISTINCT [dropoff_zone_id]),
            count(DISTINCT [driver_note])
        ] AS varieties
    FROM (${build_silver})
    WHERE cab_id IS NOT NULL
    GROUP BY cab_id, tpep_pickup_datetime
    HAVING versions > 1
)
