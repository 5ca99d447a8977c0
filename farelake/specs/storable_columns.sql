* REPLACE (
    if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
    if(isfinite(pickup_longitude), pickup_longitude, NULL) AS pickup_longitude,
    if(isfinite(pickup_latitude), pickup_latitude, NULL) AS pickup_latitude,
    if(isfinite(dropoff_longitude), dropoff_longitude, NULL) AS dropoff_longitude,
    if(isfinite(dropoff_latitude), dropoff_latitude, NULL) AS dropoff_latitude,
    if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
    if(isfinite(extra), extra, NULL) AS extra,
    if(isfinite(mta_tax), mta_tax, NULL) AS mta_tax,
    if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
    if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
    if(isfinite(improvement_surcharge), improvement_surcharge, NULL) AS improvement_surcharge,
    if(isfinite(total_amount), total_amount, NULL) AS total_amount
)
