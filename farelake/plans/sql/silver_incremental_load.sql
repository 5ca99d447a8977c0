SELECT * EXCLUDE (first_received),
    CASE WHEN first_received < '2015-01-01' THEN 1 WHEN first_received < '2015-03-01' THEN 2 ELSE 3 END
        AS load_number
FROM (${received_silver})
