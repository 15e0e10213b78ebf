"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.session import stored


def follow(links: DataFrame) -> DataFrame:
    """For ``links`` (id, to), each from an id to another or to itself: where following them ends (id, to).

    Each round doubles the steps taken, so a chain of a thousand links takes
    ten.  Links must not form a circle of several ids.
    """
    at = stored(links.withColumn("moved", F.lit(True)), "links")
    while not at.where("moved").isEmpty():
        ahead = at.where("to <> id").select(F.col("id").alias("to"), F.col("to").alias("next"))
        at = stored(at.drop("moved").join(ahead, "to", "left").select(
            "id", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "links")
    return at.select("id", "to")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in the undirected ``edges`` (a, b): columns id and component.

    In each round every node links to its smallest neighbour, and all nodes
    from which these links lead to the same end become one, until no edge is
    left.  A round at least halves the nodes that still have edges.  The
    tables of each round are written, so that a lost executor costs no earlier
    round.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    roots = None
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = follow(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("to")))
        if roots is None:
            roots = joined.withColumnRenamed("to", "component")
        else:
            moved = joined.select(F.col("id").alias("component"), "to")
            roots = stored(roots.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "roots")
        a, b = (joined.select(F.col("id").alias(x), F.col("to").alias(f"root_{x}")) for x in "ab")
        edges = stored(edges.join(a, "a").join(b, "b").where("root_a <> root_b").select(
            F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return roots


class Groups:
    """Groups of items 0..n-1 that links join, within one task."""

    def __init__(self, n: int) -> None:
        import numpy as np

        self.of = np.arange(n)

    def join(self, a: int, others) -> None:
        """Put ``a`` and all ``others`` into one group, named for its smallest member."""
        import numpy as np

        names = np.unique(np.append(self.of[others], self.of[a]))
        if len(names) > 1:
            self.of[np.isin(self.of, names[1:])] = names[0]
