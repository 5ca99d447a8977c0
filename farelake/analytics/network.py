"""Graph analytics with zones as nodes and trip routes as edges.

Trips are aggregated to one edge per route, and the graph algorithms run as iterative joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from farelake.analytics.routes import filter_trips_with_route, route_statistics
from farelake.operators.keyed import broadcast_if_small, join_null_safe
from farelake.schema import ROUTE_COLUMNS
from farelake.sources.scratch import Materialized, materialize

MIN_TRIPS_PER_LEG = 3
FOLLOW_PROBABILITY = 0.85
SCORE_TOLERANCE = 1e-11

_ITERATIONS_PER_CHECKPOINT = 8
_ZONE_PAIR_COLUMNS = ["from_zone_id", "to_zone_id"]


def fastest_paths(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the shortest travel time, and any direct leg's time, for each connected zone pair.

    A leg is a route between two mapped zones with at least three trips, weighted by median duration.
    """
    mapped_zones = zones.filter(col("boundary").isNotNull())
    routes = route_statistics(
        valid_trips.filter(col("pickup_zone_id") != col("dropoff_zone_id"))
    )
    for zone_col in ROUTE_COLUMNS:
        routes = routes.join(
            mapped_zones.select(col("zone_id").alias(zone_col)), zone_col, "left_semi"
        )
    legs = materialize(
        routes.filter(col("trips") >= MIN_TRIPS_PER_LEG)
        .select(*ROUTE_COLUMNS, "median_minutes")
        .toDF(*_ZONE_PAIR_COLUMNS, "direct_minutes"),
        "legs",
    )
    return _shortest_paths(legs).join(legs.frame, _ZONE_PAIR_COLUMNS, "left")


def flow_rank(valid_trips: DataFrame, tolerance: float = SCORE_TOLERANCE) -> DataFrame:
    """Compute each zone's PageRank score, with edges weighted by trip count."""
    edges = materialize(
        filter_trips_with_route(valid_trips)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF(*_ZONE_PAIR_COLUMNS, "trips"),
        "flows",
    )
    is_departure = col("end") == "from_zone_id"
    traffic = (
        edges.frame.unpivot("trips", _ZONE_PAIR_COLUMNS, "end", "zone_id")
        .groupBy("zone_id")
        .agg(
            F.sum(when(is_departure, col("trips")).otherwise(0)).alias("departures"),
            F.sum(when(is_departure, 0).otherwise(col("trips"))).alias("arrivals"),
        )
    )
    zones = materialize(traffic, "traffic")
    transitions = materialize(
        _transition_probabilities(edges.frame, zones), "moves"
    ).frame
    return zones.frame.join(
        _stationary_distribution(transitions, zones, tolerance), "zone_id"
    )


def _shortest_paths(legs: Materialized) -> DataFrame:
    """Find all-pairs shortest paths by extending newly improved paths until none improves."""
    minutes = col("fastest_minutes")
    improved = col("improved")
    next_legs = broadcast_if_small(
        legs.frame.toDF("via", "to_zone_id", "leg_minutes"), legs.rows
    )
    paths = legs.frame.toDF(*_ZONE_PAIR_COLUMNS, "fastest_minutes").withColumn(
        "improved", lit(True)
    )
    while True:
        candidate_paths = (
            paths.filter(improved)
            .withColumnRenamed("to_zone_id", "via")
            .join(next_legs, "via")
            .filter(col("from_zone_id") != col("to_zone_id"))
            .select(
                *_ZONE_PAIR_COLUMNS,
                (minutes + col("leg_minutes")).alias("fastest_minutes"),
            )
        )
        best_paths = (
            paths.select(*_ZONE_PAIR_COLUMNS, minutes, minutes.alias("known"))
            .unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy(*_ZONE_PAIR_COLUMNS)
            .agg(
                F.min(minutes).alias("fastest_minutes"),
                (~F.min(minutes).eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
        checkpoint = materialize(best_paths, "paths", improved=count_if(improved))
        paths = checkpoint.frame
        if not checkpoint.measures["improved"]:
            return paths.drop("improved")


def _transition_probabilities(edges: DataFrame, zones: Materialized) -> DataFrame:
    """Return the random walk's transitions, with their probabilities in the ``chance`` column.

    Teleports go through a virtual node with a null id, which avoids an edge for every zone pair.
    That node has a self-loop with probability 0.5; without it, the walk could oscillate forever.
    """
    zone_id = col("zone_id")
    teleport_node = lit(None)
    departures = zones.frame.select(zone_id.alias("from_zone_id"), "departures")
    follow_prob = FOLLOW_PROBABILITY * col("trips") / col("departures")
    teleport_prob = when(col("departures") > 0, 1 - FOLLOW_PROBABILITY).otherwise(1.0)
    return (
        edges.join(broadcast_if_small(departures, zones.rows), "from_zone_id")
        .select(*_ZONE_PAIR_COLUMNS, follow_prob.alias("chance"))
        .union(zones.frame.select(zone_id, teleport_node, teleport_prob))
        .union(
            zones.frame.select(teleport_node, zone_id, lit(0.5 / max(zones.rows, 1)))
        )
        .union(
            edges.sparkSession.range(1, numPartitions=1).select(
                teleport_node, teleport_node, lit(0.5)
            )
        )
    )


def _stationary_distribution(
    transitions: DataFrame, zones: Materialized, tolerance: float
) -> DataFrame:
    """Run power iteration until the node probabilities converge within ``tolerance``."""
    probability = col("share")
    distribution = zones.frame.select(
        "zone_id", lit(1 / max(zones.rows, 1)).alias("share")
    )
    while True:
        previous_distribution = distribution.toDF("zone_id", "before")
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            source_probs = broadcast_if_small(
                distribution.toDF("from_zone_id", "share"), zones.rows + 1
            )
            distribution = (
                join_null_safe(transitions, source_probs, ["from_zone_id"])
                .groupBy(col("to_zone_id").alias("zone_id"))
                .agg(F.sum(probability * col("chance")).alias("share"))
            )
        checkpoint = materialize(
            join_null_safe(distribution, previous_distribution, ["zone_id"], "left"),
            "shares",
            change=zeroifnull(F.sum(F.abs(probability - zeroifnull("before")))),
            in_zones=F.sum(when(col("zone_id").isNotNull(), probability)),
        )
        distribution = checkpoint.frame.drop("before")
        if checkpoint.measures["change"] <= tolerance:
            return distribution.select(
                "zone_id",
                (probability / checkpoint.measures["in_zones"]).alias("score"),
            )
