"""Connected components of a link table, by repeated grouped aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("x")).first()
    return row.n, row.x


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    The large star moves a node's larger neighbours, the small star its smaller ones and the
    node itself.  Only (node, smallest) pairs are made, never pairs of neighbours.
    """
    around = edges.union(edges.select("b", "a")) if large else edges
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = around.join(smallest, "a").where("b > a" if large else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every linked node: the smallest node that links lead to.

    ``edges`` has two long columns ``a`` and ``b``; loops, nulls and repeats are ignored.
    The number of passes grows with the logarithm of the longest chain.  Every pass is
    written to shared storage.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        edges = stored(_star(_star(edges, True), False), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
