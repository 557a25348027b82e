"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshard.llm.tables import look_up, saved


def _centres(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the smallest node around ``node``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return look_up(links, least, "node", spread="other").select(
        "node", "other", F.least("node", "least").alias("centre"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each
    component, which names it.

    ``links`` has two long columns, node and other.  Large-star and small-star
    steps alternate: the first hangs a node's larger neighbours on its smallest
    one, the second does so for its smaller neighbours and itself.  The links
    shrink towards one star per component in a number of rounds that grows with
    the logarithm of its size.  Each round is written to the shared folder."""
    tidy = lambda df: df.where("node <> other").distinct()
    links = saved(tidy(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = tidy(_centres(both).where("other > node").select(F.col("other").alias("node"), F.col("centre").alias("other")))
        near = _centres(saved(large, "links"))
        small = near.select(F.explode(F.array("node", "other")).alias("node"), F.col("centre").alias("other"))
        links = saved(tidy(small), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select("node", F.col("other").alias("component"))
