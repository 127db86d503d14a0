"""Connected components of a link table, computed as repeated joins.

Alternates two steps until the links no longer change: every node links its
larger neighbours to its smallest one, then every node links its smaller
neighbours to the smallest of them. Each link ends at the smallest node of
its component. The links stay distributed and are stored once per pass in
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.runtime import cut_lineage


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Rows (node, other) with the smallest of the node and all its others."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("smallest"))
    return pairs.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))


def _links(node, other) -> list:
    return [F.greatest(node, other).alias("node"), F.least(node, other).alias("other")]


def _pass(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    links = _to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
    near = _to_smallest(links.distinct())
    own = near.select("node", F.col("smallest").alias("other"))
    rest = near.filter("other > smallest").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
    return own.unionByName(rest).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that is not itself the smallest.

    Links with a null end and links of a node to itself are ignored.
    """
    links = cut_lineage(links.select(*_links(F.col(a), F.col(b))).filter("node > other").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("other").alias("component"))
        seen = state
        links = cut_lineage(_pass(links))
