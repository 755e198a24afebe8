"""Exact search for the vectors with the greatest inner products, by elimination with pivots.

One more coordinate gives all vectors the same length and leaves inner products with queries as
they are; a greater product then means a smaller distance.  A table keeps the distance of every
vector to many pivots.  By the triangle inequality, the difference between a query's and a
vector's distance to a pivot is a lower bound on their own distance, and the maximum over all
pivots is the bound used.  Candidates are computed in the order of their bounds, until the next
one can't enter the result any more.

Vectors lie in blocks of neighbours.  A block of queries first meets the blocks with the best
bounds; what it finds there rules out many of the others, and then it meets the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import read_table, stored
from ledgerline.operators.common import bounded_broadcast

PIVOTS = 32
# Vectors the pivots are chosen from: those whose hash is least.
PIVOT_SAMPLE = 2_000
BLOCK = 4_096
QUERY_BLOCK = 1_024
# Rows of a block that are computed first; each step doubles what has been computed.
FIRST_STEP = 512
# Blocks that each block of queries meets before the others.
NEAR_BLOCKS = 2
# Blocks whose bounds, half a kilobyte each, are broadcast at most.
BROADCAST_BLOCKS = 20_000
NO_FLOOR = np.iinfo(np.int64).min
_BLOCK_COLUMNS = "block long, v binary, nodes binary, least binary, table binary, low array<double>, high array<double>"
_FOUND = "query long, node long, least_id long, score long"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.int64)


def raised(v: np.ndarray, longest: float | None) -> np.ndarray:
    """The vectors with the coordinate that makes each as long as the longest one; 0 for queries."""
    v = v.astype(np.float64)
    return np.column_stack([v, np.zeros(len(v)) if longest is None else
                            np.sqrt(np.maximum(longest ** 2 - (v * v).sum(axis=1), 0))])


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each point to each pivot."""
    return np.stack([np.sqrt(((points - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def chosen_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Points far from each other: each is the farthest from those before it."""
    chosen = [0]
    away = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def products(queries: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, one row per query."""
    largest = float(np.abs(v).max(initial=0)) * float(np.abs(queries).max(initial=0)) * v.shape[1]
    # Floating-point products are faster, and exact as long as every sum stays below 2 ** 53.
    return (queries.astype(np.float64) @ v.astype(np.float64).T).astype(np.int64) if largest < 2 ** 53 else queries @ v.T


def _most(queries: np.ndarray, query_table: np.ndarray, table: np.ndarray, longest: float) -> np.ndarray:
    """The most that each row of ``table`` can score with each query."""
    away = np.zeros((len(queries), len(table)), np.float32)
    for asked, stored_ones in zip(query_table.T.astype(np.float32), table.T.astype(np.float32), strict=True):
        np.maximum(away, np.abs(stored_ones - asked[:, None]), out=away)
    both = (queries.astype(np.float64) ** 2).sum(axis=1) + longest ** 2
    # The last terms cover rounding.
    return (both / 2 + 1 + 1e-5 * both)[:, None] - away * away / 2


def best_of_block(queries: np.ndarray, query_table: np.ndarray, v: np.ndarray, table: np.ndarray, least: np.ndarray,
                  longest: float, count: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, place and score of the ``count`` best rows of ``v`` for each query.

    Of equal scores the one with the smallest ``least`` comes first.  Rows that score below
    the query's floor are left out.  Rows are computed in the order of their best bounds, and
    only for the queries to which the rest of them can still matter.
    """
    most = _most(queries, query_table, table, longest)
    order = np.argsort(-most.max(axis=0))
    edges = [0, *(FIRST_STEP << np.arange(32)).tolist()]
    edges = [e for e in edges if e < len(v)]
    # What the rows from each step on can score at most.
    rest = np.maximum.accumulate(np.maximum.reduceat(most[:, order], edges, axis=1)[:, ::-1], axis=1)[:, ::-1]
    floors, found = floors.copy(), np.zeros((3, 0), np.int64)
    for step, (start, end) in enumerate(zip(edges, [*edges[1:], len(v)], strict=True)):
        still = np.flatnonzero(rest[:, step] >= floors)
        if not len(still):
            break
        part = order[start:end]
        scores = products(queries[still], v[part])
        if len(part) >= count:
            floors[still] = np.maximum(floors[still], np.partition(scores, -count, axis=1)[:, -count])
        i, j = np.nonzero(scores >= floors[still][:, None])
        found = np.concatenate([found, [still[i], part[j], scores[i, j]]], axis=1)
        found = found[:, np.lexsort((least[found[1]], -found[2], found[0]))]
        first = np.searchsorted(found[0], found[0])
        found = found[:, np.arange(len(first)) - first < count]
        asked, sizes = np.unique(found[0], return_counts=True)
        full = asked[sizes == count]
        floors[full] = np.maximum(floors[full], found[2][np.searchsorted(found[0], full, side="right") - 1])
    return found[0], found[1], found[2]


def _blocks(nodes: DataFrame, pivots: np.ndarray, longest: float | None, size: int) -> DataFrame:
    """Vectors packed with their rows of the pivot table, neighbours together, and the table's bounds per block."""
    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                v = _matrix(batch["v"])
                table = distances(raised(v, longest), pivots)
                near = table.argmin(axis=1)
                yield pd.DataFrame({"cell": near.astype(np.int32), "away": table[np.arange(len(v)), near],
                                    "node": batch["node"], "least_id": batch["least_id"],
                                    "v": [x.tobytes() for x in v], "table": [x.tobytes() for x in table]})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch[at:at + size]
                joined = b"".join(part["table"])
                table = np.frombuffer(joined, np.float64).reshape(len(part), -1)
                yield pd.DataFrame({"block": [part["node"].iloc[0]], "v": [b"".join(part["v"])],
                                    "nodes": [part["node"].to_numpy(np.int64).tobytes()],
                                    "least": [part["least_id"].to_numpy(np.int64).tobytes()],
                                    "table": [joined], "low": [table.min(axis=0)], "high": [table.max(axis=0)]})

    rows = nodes.select("node", "least_id", "v").mapInPandas(
        located, "cell int, away double, node long, least_id long, v binary, table binary")
    return (rows.repartitionByRange("cell", "away", "node").sortWithinPartitions("cell", "away")
            .mapInPandas(packed, _BLOCK_COLUMNS))


def _met(pairs: DataFrame, queries: DataFrame, blocks: DataFrame, floors: DataFrame | None, longest: float,
         count: int) -> DataFrame:
    """The best rows that each query finds in each block its own block is paired with."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch.itertuples():
                ids, asked = (np.frombuffer(x, np.int64) for x in (t.nodes, t.query_nodes))
                least = np.frombuffer(t.least, np.int64)
                v, q = np.frombuffer(t.v, np.int64).reshape(len(ids), -1), np.frombuffer(t.query_v, np.int64).reshape(len(asked), -1)
                table, query_table = (np.frombuffer(x, np.float64).reshape(n, -1)
                                      for x, n in ((t.table, len(ids)), (t.query_table, len(asked))))
                floors = np.full(len(asked), NO_FLOOR)
                if t.known is not None:
                    by_node = dict(zip(t.known.tolist(), t.floors.tolist(), strict=True))
                    floors = np.array([by_node.get(i, NO_FLOOR) for i in asked.tolist()])
                query, place, score = best_of_block(q, query_table, v, table, least, longest, count, floors)
                yield pd.DataFrame({"query": asked[query], "node": ids[place], "least_id": least[place], "score": score})

    asked = queries.select(F.col("block").alias("query_block"), F.col("v").alias("query_v"),
                           F.col("nodes").alias("query_nodes"), F.col("table").alias("query_table"))
    none = F.lit(None).cast("array<long>")
    asked = (asked.join(floors, "query_block", "left") if floors is not None else
             asked.withColumns({"known": none, "floors": none}))
    return (pairs.select("query_block", "block").join(asked, "query_block")
            .join(blocks.select("block", "v", "nodes", "least", "table"), "block").mapInPandas(search, _FOUND))


def _first(rows: DataFrame, by: str, count: int, *order: Column | str) -> DataFrame:
    """The first ``count`` rows of each ``by``; only so many of each leave a task."""
    w = Window.partitionBy(by).orderBy(*order)
    return rows.withColumn("place", F.row_number().over(w)).where(f"place <= {count}")


def nearest_nodes(nodes: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """(query, node, least_id, score): the ``count`` best of ``nodes`` for each node of ``asked``."""
    longest = float(nodes.select(F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + CAST(x AS double) * x))").alias("n"))
                    .agg(F.max("n")).first()[0])
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(PIVOT_SAMPLE).select("v").toPandas()
    pivots = chosen_pivots(raised(_matrix(sample["v"]), longest))
    blocks = stored(_blocks(nodes, pivots, longest, BLOCK), "blocks")
    queries = stored(_blocks(asked, pivots, None, QUERY_BLOCK), "query_blocks")
    # The least distance that the pivots allow between a query of one block and a vector of the other.
    gap = ("array_max(zip_with(zip_with(low, query_high, (x, y) -> x - y), zip_with(query_low, high, (x, y) -> x - y), "
           "(x, y) -> greatest(x, y, 0D)))")
    bounds = queries.selectExpr("block AS query_block", "low AS query_low", "high AS query_high").join(
        bounded_broadcast(blocks.select("block", "low", "high"), limit=BROADCAST_BLOCKS))
    pairs = stored(bounds.select("query_block", "block", F.expr(gap).alias("gap")), "block_pairs")
    near = _first(pairs, "query_block", NEAR_BLOCKS, "gap", "block")
    found = stored(_first(_met(near, queries, blocks, None, longest, count), "query", count, F.desc("score"), "least_id"), "near")
    floors = found.where(f"place = {count}").selectExpr("query", "score AS floor")
    of_block = queries.select(F.col("block").alias("query_block"), "nodes")
    floors = floors.join(_query_blocks(of_block), "query").groupBy("query_block").agg(
        F.collect_list(F.struct("query", "floor")).alias("f")).selectExpr(
        "query_block", "f.query AS known", "f.floor AS floors")
    rest = pairs.join(near.select("query_block", "block"), ["query_block", "block"], "left_anti")
    more = _met(rest, queries, blocks, floors, longest, count)
    return _first(found.drop("place").unionByName(more), "query", count, F.desc("score"), "least_id").drop("place")


def _query_blocks(of_block: DataFrame) -> DataFrame:
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, nodes in batch.itertuples(index=False):
                yield pd.DataFrame({"query": np.frombuffer(nodes, np.int64), "query_block": block})

    return of_block.mapInPandas(listed, "query long, query_block long")


def top_products(vectors: DataFrame, is_query: str, count: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the greatest inner products of each query with all other vectors.

    ``vectors`` has vec_id and ``v``, an array of whole numbers; ``is_query`` is a condition on
    vec_id.  Equal scores are ranked by smaller vec_id.  Rows without id, without vector or with a
    null in it take no part.  A shorter vector counts as filled up with zeros.  Rows that repeat an
    id and its vector count once; a query never finds a row with its own id.  Scores are exact
    within the range of 64-bit integers.

    Equal vectors are searched once.  Of their ids only the ``count`` + 1 smallest can be in a
    result, so a vector that very many rows share costs no more than any other.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id IS NOT NULL AND v IS NOT NULL AND forall(v, x -> x IS NOT NULL)")
    dims = usable.agg(F.max(F.size("v"))).first()[0]
    if dims is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    usable = usable.select("vec_id", F.expr(f"concat(v, array_repeat(0L, greatest({dims}, 1) - size(v)))").alias("v"))
    nodes = stored(usable.groupBy("v").agg(F.min("vec_id").alias("least_id"), F.count_if(F.expr(is_query)).alias("asked"))
                   .withColumn("node", F.monotonically_increasing_id()), "vectors")
    asked = nodes.where("asked > 0")
    if asked.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = stored(nearest_nodes(nodes, asked, count + 1), "best")
    # The ids behind the vectors found, and behind the queries.
    rows = usable.join(nodes.select("v", "node", "asked"), "v").select("vec_id", "node", "asked")
    copies = _first(rows.join(best.select("node").distinct(), "node", "left_semi").groupBy("node", "vec_id").count(),
                    "node", count + 1, "vec_id").select("node", "vec_id")
    entries = _first(best.join(copies, "node"), "query", count + 1, F.desc("score"), "vec_id").select("query", "vec_id", "score")
    queries = rows.where("asked > 0").where(is_query).select(F.col("node").alias("query"), F.col("vec_id").alias("query_id")).distinct()
    found = queries.join(entries, "query").where("vec_id <> query_id")
    return _first(found, "query_id", count, F.desc("score"), "vec_id").select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding the five others with the greatest products, in 256ths."""
    rows = read_table(spark, folder, "embeddings").where(
        "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    return top_products(rows.selectExpr("vec_id", "transform(embedding, x -> floor(256 * CAST(x AS double))) AS v"), "vec_id % 50 = 0")
