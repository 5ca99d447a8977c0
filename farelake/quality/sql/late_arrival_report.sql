SELECT "year", "month", vendorid,
    count(*) AS trips,
    count(*) FILTER (delay > 2) AS late_trips,
    count(*) FILTER (delay < 0) AS early_trips,
    avg(delay) AS avg_delay_days,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, first_received::DATE - tpep_pickup_datetime::DATE AS delay FROM (${received_silver}))
GROUP BY ALL
