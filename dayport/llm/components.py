"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayport.session import shuffles_freed, work_root


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node ``a``."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); the component is its smallest node.

    Stars around the smallest neighbour replace the edges, in turn for larger
    and for smaller neighbours, until nothing changes.  The number of rounds
    grows with the logarithm of the graph's diameter.  Every round is written to
    the shared work folder, so a lost executor costs one round.
    """
    work_root(edges.sparkSession)
    with shuffles_freed(edges.sparkSession):
        forward = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        forward = forward.distinct().checkpoint()
        state = None
        while True:
            both = forward.unionByName(forward.select(F.col("b").alias("a"), F.col("a").alias("b")))
            # Larger neighbours of a node move to its smallest neighbour.
            large = (
                both.join(_nearest(both).withColumn("least", F.least("a", "least")), "a")
                .where("b > a")
                .select(F.col("b").alias("a"), F.col("least").alias("b"))
                .distinct()
            )
            # So do the node itself and its smaller neighbours.
            near = _nearest(large)
            small = large.join(near, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            forward = small.unionByName(near.withColumnRenamed("least", "b")).distinct().checkpoint()
            after = forward.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
            if after == state:
                break
            state = after
    roots = forward.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return forward.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
