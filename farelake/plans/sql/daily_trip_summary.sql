SELECT tpep_pickup_datetime::DATE AS trip_date, ${daily_measures}
FROM (${valid_trips})
GROUP BY ALL
