"""Connected components of a graph given as an edge table.

Alternates two steps until the edges stop changing (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  The large star hands every larger
neighbour of a node the least node the first one knows; the small star does the
same for the smaller neighbours.  Edges end as stars around the least node of
each component.  The number of rounds grows with the logarithm of the longest
path, whatever the order of the names along it, so there is no round limit.

Each round deals the edges by node once per star; what a node tells its
neighbours is a ``min`` that combines before the shuffle, so one node with a
third of all edges costs no single task more than its partial results.  Rounds
end in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.session import checkpointed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hand the least node around each ``u`` to its neighbours ``v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    known = edges.join(least, "u")
    if larger:
        return known.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    told = known.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return told.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node that
    has an edge to another node.

    ``edges`` has two columns of one orderable type.  Loops, repeated edges and
    rows with a null end say nothing and are ignored; an empty table gives an
    empty table.
    """
    left, right = edges.columns
    pair = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b")
    current = checkpointed(
        pair.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        grown = _star(both, larger=True).distinct()
        current = checkpointed(_star(grown, larger=False).distinct())
        # An order-free digest of the edge set: equal twice running means settled.
        seen = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if seen == state:
            break
        state = seen
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
