"""Connected components of a link table, by repeated contraction on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Each round hooks every node to its smallest
    neighbour, follows the hooks to their end, and rewrites the links between the ends, until none is left. A round
    leaves at most half of the linked nodes, and each step along the hooks doubles their reach, so long chains
    take few jobs too.
    Links repeated, reversed or from a node to itself change nothing; no links give no rows; links with a null
    end are ignored. Returns ``node`` and ``root``; two nodes share a root when a chain of links joins them.
    """
    links = materialize(_undirected(links))
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = materialize(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
            .select("node", F.least("node", "low").alias("root"))
        )
        hooks = _ends(hooks)
        if roots is None:
            roots = hooks
        else:
            step = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = materialize(roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        a = hooks.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        b = hooks.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = materialize(
            _undirected(links.join(a, "a").join(b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        )
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots


def _ends(hooks: DataFrame) -> DataFrame:
    """Replace the root of every node by the root's own root, until all are final."""
    moved = True
    while moved:
        far = hooks.select(F.col("node").alias("root"), F.col("root").alias("far"))
        further = materialize(hooks.join(far, "root").select("node", F.col("far").alias("root"), (F.col("far") != F.col("root")).alias("moved")))
        moved = not further.filter("moved").isEmpty()
        hooks = further.select("node", "root")
    return hooks


def _undirected(links: DataFrame) -> DataFrame:
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
