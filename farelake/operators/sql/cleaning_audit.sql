SELECT rows_in, rows_out,
    rows_in - rows_out AS rows_removed,
    rows_in - different AS duplicates_removed,
    different - rows_out AS incomplete_removed
FROM (
    SELECT
        (${row_count}) AS rows_in,
        count(*) AS different,
        count(*) FILTER (${is_complete}) AS rows_out
    FROM (${dedup_rows})
)
