WITH RECURSIVE dense AS (
    SELECT
        floor(pickup_longitude * 512)::INTEGER AS cell_x,
        floor(pickup_latitude * 512)::INTEGER AS cell_y,
        count(*) AS pickups
    FROM (${valid_history})
    WHERE abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90
        AND NOT (pickup_longitude = 0 AND pickup_latitude = 0)
    GROUP BY cell_x, cell_y
    QUALIFY pickups * count(*) OVER () >= 2 * sum(pickups) OVER ()
), touching AS (
    SELECT a AS one, b AS other
    FROM dense AS a JOIN dense AS b
        ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
), reachable AS (
    SELECT one, other FROM touching
    UNION
    SELECT reachable.one, touching.other
    FROM reachable JOIN touching ON touching.one = reachable.other
)
SELECT one.cell_x AS cell_x, one.cell_y AS cell_y, one.pickups AS pickups,
    min(other).cell_x AS area_x, min(other).cell_y AS area_y,
    count(*) AS area_cells, sum(other.pickups)::BIGINT AS area_pickups
FROM reachable
GROUP BY one
