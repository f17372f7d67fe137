"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.tables import Intermediates, written


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another one.

    Takes ``a`` and ``b``, of any type with an order; returns ``node`` and ``component``, the
    smallest node that can be reached. Loops, repeated edges and nulls do no harm.

    Each round puts the nodes in an order and gives every node the name of the first among itself
    and its neighbours; nodes of one name become one. In their own order, groups of nodes with
    short ways between them are done in a few rounds. A long chain is not; in a random order about
    half of its nodes remain. So after the first rounds every other one takes a new random order,
    and the rounds grow with the logarithm of the longest chain. The names of all rounds, followed
    from the last one back, lead to the components. All steps are joins and aggregations: no task
    and no driver ever holds a component. Each written table is deleted after its last use.
    """
    work = Intermediates()
    edges = work.write(edges.where("a <> b").select("a", "b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def placed(node: str, number: int = len(rounds)) -> F.Column:
            place = F.xxhash64(node, F.lit(number)) if number > 4 and number % 2 else F.lit(0).cast("long")
            return F.struct(place.alias("place"), F.col(node).alias("node"))

        first = F.least(F.min(placed("b")), F.min(placed("a")))
        names = work.write(both.groupBy("a").agg(first["node"].alias("name")), "names")
        rounds.append(names)
        renamed = edges.join(names, "a").select(F.col("name").alias("new_a"), F.col("b").alias("a")).join(names, "a")
        left = renamed.where("new_a <> name").select(F.col("new_a").alias("a"), F.col("name").alias("b")).distinct()
        done, edges = edges, work.write(left, "edges")
        work.delete(done)
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found, earlier = rounds[-1], rounds[:-1]
    while earlier:
        later = found.select(F.col("a").alias("name"), F.col("name").alias("last_name"))
        found = earlier.pop().join(later, "name", "left").select("a", F.coalesce("last_name", "name").alias("name"))
    found = written(found, "components")
    work.delete(edges, *rounds)
    smallest = found.groupBy("name").agg(F.min("a").alias("component"))
    return found.join(smallest, "name").select(F.col("a").alias("node"), "component")
