"""Connected components of links between rows, computed in shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songledger.operators.tables import stored as _stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component).

    ``links`` holds pairs (a, b) of ids.  Every round maps each id to its
    first neighbour and contracts the links.  The first round goes by the ids
    themselves, which settles groups around their smallest id.  Each later one
    takes a new random order, in which a fixed part of the ids can be expected
    to go whatever the links look like, so their number falls
    exponentially, also along a chain of ascending ids.
    """
    edges, labels, rounds = _stored(links.where("a != b").distinct()), None, 0
    while labels is None or not edges.isEmpty():
        place = (lambda c: F.xxhash64(F.lit(rounds), c)) if rounds else (lambda c: c)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(place(F.col("b"))).alias("place"), F.min_by("b", place(F.col("b"))).alias("b"))
        step = _stored(nearest.select("a", F.when(place(F.col("a")) < F.col("place"), F.col("a")).otherwise(F.col("b")).alias("to")))
        if labels is None:
            labels = step.select(F.col("a").alias("id"), F.col("to").alias("component"))
        else:
            moved = step.select(F.col("a").alias("component"), "to")
            labels = labels.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        labels = _stored(labels)
        ends = edges.join(step, "a").select(F.col("to").alias("a"), "b")
        ends = ends.join(step.select(F.col("a").alias("b"), F.col("to").alias("end")), "b").select("a", F.col("end").alias("b"))
        edges = _stored(ends.where("a != b").distinct())
        rounds += 1
    if rounds > 1:  # a random order ends at any id of the component
        smallest = labels.groupBy("component").agg(F.min("id").alias("smallest"))
        labels = _stored(labels.join(smallest, "component").select("id", F.col("smallest").alias("component")))
    return labels
