SELECT moment, "year", "month", count(*) AS row_count, count(*) FILTER (is_valid) AS valid_trips
FROM (SELECT *, unnest(['after_stop', 'after_restart']) AS moment FROM (${received_silver}))
WHERE moment = 'after_restart' OR first_received < '2015-03-01'
GROUP BY ALL
