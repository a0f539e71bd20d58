"""Connected components of a link table, by alternating large-star and small-star steps.

Each step points nodes at their smallest known neighbour.  The number of steps
grows with the logarithm of the longest chain, and no step gathers a component:
hubs are handled by a minimum per node and a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.rows import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Return ``node, root`` for every node of ``links(a, b)`` that isn't its own root.

    ``root`` is the smallest node that can be reached.  Links from a node to itself,
    repeated links and links with a null end are ignored; no links give no rows.
    ``folder`` must not exist yet; the steps are written there.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("a is not null and b is not null and a <> b").distinct(), folder, "links")
    seen, step = _mark(edges), 0
    while seen[0]:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = stored(both.groupBy("node").agg(F.least("node", F.min("root")).alias("low")), folder, f"low{step}a")
        up = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        up = stored(up.distinct(), folder, f"step{step}a")
        lowest = stored(up.groupBy("node").agg(F.min("root").alias("low")), folder, f"low{step}b")
        side = up.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(side.union(lowest.select("node", F.col("low").alias("root"))).distinct(), folder, f"step{step}b")
        now, step = _mark(edges), step + 1
        if now == seen:
            break
        seen = now
    return edges


def _mark(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and a hash over the set of them: both stay when a step changes nothing."""
    n, mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return n, mark or 0
