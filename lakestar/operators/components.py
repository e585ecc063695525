"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star contraction: a *large star* hangs every larger neighbour of a
node under the smallest node around it, a *small star* does the same with the
smaller neighbours. Repeated until the edges no longer change, every component is
one star around its smallest node. The number of passes grows with the logarithm
of the longest chain, not with its length, and passes go on until nothing changes.
A node's neighbourhood is only ever reduced to a grouped minimum, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(edges: DataFrame) -> DataFrame:
    """Per ``src``, its smallest neighbour (or itself) as ``low``, next to each edge."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    return edges.join(lowest, "src").withColumn("_low", F.least("src", "_low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return _hang(both).where("dst > src").select(F.col("dst").alias("src"), F.col("_low").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Expects ``src`` > ``dst`` in every edge, which the large star guarantees."""
    hung = _hang(edges)
    moved = hung.select(F.explode(F.array("src", "dst")).alias("src"), F.col("_low").alias("dst"))
    return moved.where("src > dst").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``node``) with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of any orderable type; direction,
    repeats, self-links and links with a null end do not matter.
    """
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    stars = edges.where("src != dst").select(high.alias("src"), low.alias("dst")).distinct().checkpoint(eager=True)
    mark = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if tuple(state) == mark or state[0] == 0:
            break
        mark = tuple(state)
        stars = _small_star(_large_star(stars)).checkpoint(eager=True)
    return (
        nodes.select("node")
        .distinct()
        .join(stars.select(F.col("src").alias("node"), F.col("dst").alias("_root")), "node", "left")
        .select("node", F.coalesce("_root", "node").alias("label"))
    )
