"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiedmix.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node, ``root``, of every node that has a link to a smaller one.

    ``links`` has two columns of the same integer type, in either order; self-links and repeated links
    are allowed. Each round links every node's larger neighbours, then its smaller ones, to the smallest
    of them, until nothing changes. Rounds grow with the logarithm of the longest path. Nodes that are
    themselves the smallest of their component, and nodes without links, are not in the result.
    """
    a, b = links.columns
    stars = stored(_oriented(links.select(F.col(a).alias("node"), F.col(b).alias("root"))), "components")
    state = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        larger = both.join(lowest, "node").filter("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = _oriented(larger)
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        stars = stored(_oriented(smaller), "components")
        before, state = state, _fingerprint(stars)
        if before == state:
            return stars


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (
        links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        .filter("node > root")
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
