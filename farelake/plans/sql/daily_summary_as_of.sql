SELECT tpep_pickup_datetime::DATE AS trip_date, ${daily_measures}
FROM (
    SELECT *, ${derived_columns}
    FROM (${trip_version_history})
    WHERE coalesce(valid_from <= '2015-03-01', true) AND coalesce(valid_to > '2015-03-01', true)
)
WHERE is_valid AND tpep_dropoff_datetime <= '2015-03-01'
GROUP BY ALL
