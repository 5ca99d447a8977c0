SELECT trip_id, trip_date, isodow(trip_date)::INTEGER AS "weekday", day_part,
    if(pickup_zone_id IS NULL, 'missing', coalesce(origin.zone_name, 'unknown')) AS pickup_zone_name,
    origin.district AS pickup_district,
    if(dropoff_zone_id IS NULL, 'missing', coalesce(goal.zone_name, 'unknown')) AS dropoff_zone_name,
    goal.district AS dropoff_district,
    if(vendorid IS NULL, 'missing', coalesce(vendor.code_label, 'unknown')) AS vendor_label,
    if(ratecodeid IS NULL, 'missing', coalesce(rate.code_label, 'unknown')) AS rate_label,
    if(payment_type IS NULL, 'missing', coalesce(payment.code_label, 'unknown')) AS payment_label,
    passenger_count, trip_distance, total_amount, trip_duration_minutes
FROM (${valid_history})
LEFT JOIN zones AS origin ON origin.zone_id = pickup_zone_id
LEFT JOIN zones AS goal ON goal.zone_id = dropoff_zone_id
LEFT JOIN code_labels AS vendor ON vendor.code_field = 'vendorid' AND vendor.code_value = vendorid
LEFT JOIN code_labels AS rate ON rate.code_field = 'ratecodeid' AND rate.code_value = ratecodeid
LEFT JOIN code_labels AS payment
    ON payment.code_field = 'payment_type' AND payment.code_value = payment_type
