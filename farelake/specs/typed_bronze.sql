-- Bronze with its types, and each untouched row in the struct "raw".
SELECT ${trip_columns}, raw
FROM (
    SELECT
        raw,
        TRY_CAST(regexp_extract(
            COLUMNS(${int_columns}), '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1
        ) AS INTEGER),
        TRY_CAST(regexp_extract(
            COLUMNS(${timestamp_columns}),
            '^[[:space:]]*(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)[[:space:]]*$',
            1
        ) AS TIMESTAMP),
        TRY_CAST(regexp_extract(
            COLUMNS(${double_columns}),
            '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)[[:space:]]*$',
            1
        ) AS DOUBLE),
        nullif(COLUMNS('^(?:.*itude|store_and_fwd_flag|cab_id|.*_zone_id|driver_note)$'), '')
    FROM bronze_trips AS raw
)
