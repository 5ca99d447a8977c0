SELECT * EXCLUDE (first_received)
FROM (${received_silver})
WHERE first_received < '2015-02-01' OR ("year" = 2015 AND "month" = 1)
