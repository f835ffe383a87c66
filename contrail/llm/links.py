"""Groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b``; their order does not matter.  In
    each round every id moves to its smallest neighbour and links follow, so
    groups shrink to their smallest id in about as many rounds as the logarithm
    of their width.  Each round is written out, so a lost executor costs one.
    """
    open_links = links.where("a != b").select("a", "b").distinct().checkpoint()
    roots = None
    while not open_links.isEmpty():
        both = open_links.union(open_links.select("b", "a"))
        moves = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "node").checkpoint()
        moved = open_links
        for end in ("a", "b"):
            moved = moved.join(moves, moved[end] == moves["node"]).drop(end, "node").withColumnRenamed("to", end)
        open_links = moved.where("a != b").select("a", "b").distinct().checkpoint()
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            later = moves.withColumnRenamed("node", "root")
            roots = roots.join(later, "root", "left").select("node", F.coalesce("to", "root").alias("root")).checkpoint()
    return open_links.toDF("node", "root") if roots is None else roots
