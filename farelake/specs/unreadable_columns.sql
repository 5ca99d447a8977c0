list_filter([
    if(raw.vendorid <> '' AND vendorid IS NULL, 'vendorid', NULL),
    if(raw.tpep_pickup_datetime <> '' AND tpep_pickup_datetime IS NULL, 'tpep_pickup_datetime', NULL),
    if(raw.tpep_dropoff_datetime <> '' AND tpep_dropoff_datetime IS NULL, 'tpep_dropoff_datetime', NULL),
    if(raw.passenger_count <> '' AND passenger_count IS NULL, 'passenger_count', NULL),
    if(raw.trip_distance <> '' AND trip_distance IS NULL, 'trip_distance', NULL),
    if(raw.ratecodeid <> '' AND ratecodeid IS NULL, 'ratecodeid', NULL),
    if(raw.payment_type <> '' AND payment_type IS NULL, 'payment_type', NULL),
    if(raw.fare_amount <> '' AND fare_amount IS NULL, 'fare_amount', NULL),
    if(raw.extra <> '' AND extra IS NULL, 'extra', NULL),
    if(raw.mta_tax <> '' AND mta_tax IS NULL, 'mta_tax', NULL),
    if(raw.tip_amount <> '' AND tip_amount IS NULL, 'tip_amount', NULL),
    if(raw.tolls_amount <> '' AND tolls_amount IS NULL, 'tolls_amount', NULL),
    if(raw.improvement_surcharge <> '' AND improvement_surcharge IS NULL, 'improvement_surcharge', NULL),
    if(raw.total_amount <> '' AND total_amount IS NULL, 'total_amount', NULL)
], lambda name: name IS NOT NULL)
