WITH rejected AS (
    SELECT * EXCLUDE (failed_column, reason) FROM (${rejected_rows_quarantine})
), respelt AS (
    SELECT
        regexp_replace(COLUMNS(${int_columns}), '^(-?\d+)\.0+$', '\1'),
        regexp_replace(COLUMNS(${double_columns}), '^(-?\d+),(\d\d?)$', '\1.\2'),
        regexp_replace(
            COLUMNS(${timestamp_columns}),
            '^(\d\d)/(1[3-9]|[23]\d)/(\d{4}) (\d\d:\d\d)$',
            '\3-\1-\2 \4:00'
        ),
        COLUMNS('^(?:.*itude|store_and_fwd_flag|cab_id|.*_zone_id|driver_note|source_file|received_at)$'),
        [${trip_columns}] AS delivered
    FROM rejected
)
SELECT * FROM (
    WITH bronze_trips AS (
        SELECT ${trip_columns}, source_file, received_at, array_to_string(list_filter(
            ${trip_column_names}, lambda name, place: [${trip_columns}][place] <> delivered[place]
        ), ',') AS repaired_columns
        FROM respelt
    )
    SELECT raw.* FROM (${typed_bronze}) WHERE ${is_complete}
)
