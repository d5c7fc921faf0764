"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two columns of nodes in any order; loops and repeated links are allowed. Each round
    moves every node to the one of itself and its neighbours that comes first in a random order, and
    keeps the links between the new nodes, until none is left. A new order each time shrinks chains as
    well as stars by a constant factor; the first round takes the nodes' own order, in which links that
    lead to the smallest node of a group collapse at once. Returns ``node`` and ``component``, without nodes that have no
    link to another node.
    """
    a, b = links.columns
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()
    links, labels, turn = materialize(links, "links"), None, 0
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b")).toDF("node", "to")
        order = F.xxhash64(F.lit(turn), "to") if turn else F.col("to")
        first = both.groupBy("node").agg(F.min_by("to", order).alias("to"))
        first = materialize(first, "first")
        if labels is None:
            moved = first.withColumnRenamed("to", "component")
        else:
            moved = labels.join(first.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        moved = materialize(moved, "labels")
        rest = links.join(first.toDF("a", "to_a"), "a").join(first.toDF("b", "to_b"), "b").where("to_a <> to_b")
        rest = materialize(rest.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        discard(links, first, *([] if labels is None else [labels]))
        links, labels, turn = rest, moved, turn + 1
    discard(links)
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
