SELECT payment_type, day_part, code_label AS payment_label,
    count(*) AS trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    sum(tip_amount) / sum(fare_amount) AS tip_rate,
    median(tip_amount / fare_amount) AS median_tip_rate
FROM (${valid_history})
LEFT JOIN code_labels ON code_field = 'payment_type' AND code_value = payment_type
WHERE isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY ALL
