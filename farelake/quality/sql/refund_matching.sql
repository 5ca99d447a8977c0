WITH payments AS (
    SELECT *, row_number() OVER (
        PARTITION BY cab_id, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount
        ORDER BY trip_id
    ) AS turn
    FROM trip_history
    WHERE isfinite(total_amount)
)
SELECT refund.trip_id AS refund_trip_id, refund.cab_id, -refund.total_amount AS amount,
    charge.trip_id AS charge_trip_id
FROM payments AS refund
LEFT JOIN payments AS charge
    ON charge.cab_id = refund.cab_id
    AND charge.tpep_pickup_datetime = refund.tpep_pickup_datetime
    AND charge.tpep_dropoff_datetime = refund.tpep_dropoff_datetime
    AND charge.total_amount = -refund.total_amount
    AND charge.turn = refund.turn
WHERE refund.total_amount < 0
