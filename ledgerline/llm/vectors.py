"""Near-duplicate embeddings by tiled comparison in order of principal components.

Vectors are scaled to length one and turned so that their leading dimensions carry most of
the variance.  Tiles of similar vectors are paired by their bounding boxes alone; the vectors
of a pair of tiles meet only after that.  They are compared by the products of the leading
dimensions plus a bound on the rest, the product of the remaining lengths.  Only pairs that can
still reach the threshold are computed in full, from the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.frames import read_table, stored

TILE = 1024
BOX = 6
LEADING = 16
# Width of the cells of the leading components by which vectors are dealt to tiles and tiles paired.
CELL = 0.25


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """One row per usable (label, embedding) with the number of rows that carry it."""
    norm = "aggregate(v, 0D, (s, x) -> s + x * x)"
    return (rows.where("label IS NOT NULL AND embedding IS NOT NULL")
            .selectExpr("label", "transform(embedding, x -> CAST(x AS double) + 0D) AS v", "vec_id")
            .where("forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
            .where(f"exists(v, x -> x <> 0)")
            .groupBy("label", "v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
            .withColumn("node", F.monotonically_increasing_id()))


def _scaled(v: np.ndarray) -> np.ndarray:
    """Vectors divided by a power of two each, which keeps all digits and prevents overflow."""
    return np.ldexp(v, -np.frexp(np.abs(v).max(axis=1, keepdims=True))[1])


def _unit(v: np.ndarray) -> np.ndarray:
    v = _scaled(v)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Principal axes of all unit vectors, strongest first, from sums taken in the tasks."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if len(batch):
                u = _unit(_matrix(batch["v"]))
                total += u.T @ u
        yield pd.DataFrame({"i": range(dims), "row": list(total)})

    sums = (vectors.where(F.size("v") == dims).select("v").mapInPandas(moments, "i int, row array<double>")
            .selectExpr("i", "posexplode(row) AS (j, x)").groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas())
    total = np.zeros((dims, dims))
    total[sums["i"], sums["j"]] = sums["x"]
    return np.linalg.eigh(total)[1][:, ::-1]


def _tiles(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Similar vectors of one label packed into tiles, with the tile's bounds in ``BOX`` turned dimensions."""
    dims, box = len(axes), min(BOX, len(axes))
    order = [f"cell{i}" for i in range(min(3, dims))]

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                v = _scaled(_matrix(batch["v"]))
                u = _unit(v) @ axes
                cells = {c: np.floor(u[:, i] / CELL).astype(np.int32) for i, c in enumerate(order)}
                yield pd.DataFrame({"label": batch["label"], "node": batch["node"], "copies": batch["copies"],
                                    "v": [x.tobytes() for x in v], **cells})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label", sort=False):
                for at in range(0, len(rows), TILE):
                    part = rows[at:at + TILE]
                    v = np.frombuffer(b"".join(part["v"]), dtype=np.float64).reshape(-1, dims)
                    u = _unit(v) @ axes
                    yield pd.DataFrame({"label": [label], "first": [part["node"].iloc[0]], "v": [v.tobytes()],
                                        "nodes": [part["node"].to_numpy(np.int64).tobytes()],
                                        "copies": [part["copies"].to_numpy(np.int64).tobytes()],
                                        "low": [u[:, :box].min(axis=0)], "high": [u[:, :box].max(axis=0)]})

    cells = ", ".join(f"{c} int" for c in order)
    turned = vectors.where(F.size("v") == dims).select("label", "node", "copies", "v").mapInPandas(
        turn, f"label int, node long, copies long, v binary, {cells}")
    return (turned.repartitionByRange("label", *order, "node").sortWithinPartitions("label", *order)
            .mapInPandas(pack, "label int, first long, v binary, nodes binary, copies binary, "
                               "low array<double>, high array<double>"))


def _tile_pairs(tiles: DataFrame, dims: int, threshold: float) -> DataFrame:
    """(first, other_first) for tiles of one label whose boxes are near enough to hold a link.

    Only the boxes are joined, one row per tile.  They meet in cells of the two leading
    components, so a label that holds most of the vectors is spread over many keys.
    """
    reach = (max(2 - 2 * threshold, 0) + 1e-9) ** 0.5
    cells = [f"cell{i}" for i in range(min(2, dims))]
    box = tiles.select("label", "first", "low", "high")

    def dealt(rows: DataFrame, low: str, high: str, margin: float) -> DataFrame:
        for i, cell in enumerate(cells):
            rows = rows.withColumn(cell, F.expr(f"explode(sequence(CAST(floor(({low}[{i}] - {margin!r}D) / {CELL}D) AS int), "
                                                f"CAST(floor(({high}[{i}] + {margin!r}D) / {CELL}D) AS int)))"))
        return rows

    other = box.select("label", *(F.col(c).alias(f"other_{c}") for c in ("first", "low", "high")))
    gap = ("aggregate(zip_with(zip_with(low, other_high, (x, y) -> x - y), zip_with(other_low, high, (x, y) -> x - y), "
           "(x, y) -> greatest(x, y, 0D)), 0D, (s, x) -> s + x * x)")
    met = dealt(box, "low", "high", reach).join(dealt(other, "other_low", "other_high", 0.0), ["label", *cells])
    return met.where(f"first <= other_first AND {gap} <= {reach * reach!r}D").select("first", "other_first").distinct()


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows of ``a`` and ``b`` whose cosine reaches the threshold."""
    u, w, k = _unit(a) @ axes, _unit(b) @ axes, min(LEADING, len(axes))
    rest = np.sqrt((u[:, k:] ** 2).sum(axis=1))[:, None] * np.sqrt((w[:, k:] ** 2).sum(axis=1))
    i, j = np.nonzero(u[:, :k] @ w[:, :k].T + rest >= threshold - 1e-9)
    lengths, others = np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
    products = np.concatenate([np.einsum("ij,ij->i", a[i[s:s + 100_000]], b[j[s:s + 100_000]])
                               for s in range(0, len(i), 100_000)] or [np.zeros(0)])
    found = products / (lengths[i] * others[j]) >= threshold
    return i[found], j[found]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position connected with each of ``n`` positions."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _compared(tiles: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Per vector and pair of tiles: how many rows it links with, and one link to its group there."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch.itertuples():
                same = t.first == t.other_first
                a, b = (np.frombuffer(x, dtype=np.float64).reshape(-1, len(axes)) for x in (t.v, t.other_v))
                nodes, others = (np.frombuffer(x, dtype=np.int64) for x in (t.nodes, t.other_nodes))
                copies, other_copies = (np.frombuffer(x, dtype=np.int64) for x in (t.copies, t.other_copies))
                i, j = linked(a, b, axes, threshold)
                if same:
                    i, j = i[i != j], j[i != j]
                    links, ids = np.bincount(i, copies[j], len(nodes)), nodes
                else:
                    links = np.concatenate([np.bincount(i, other_copies[j], len(nodes)),
                                            np.bincount(j, copies[i], len(others))])
                    ids, j = np.concatenate([nodes, others]), j + len(nodes)
                some = links > 0
                roots = _roots(len(ids), i, j)
                yield pd.DataFrame({"node": ids[some], "links": links[some].astype(np.int64), "root": ids[roots[some]]})

    # Merge joins leave the pairs spread over the tasks, also when the tiles are few.
    packed = tiles.select("first", "v", "nodes", "copies").hint("merge")
    pairs = _tile_pairs(tiles, len(axes), threshold).join(packed, "first").join(
        packed.select(*(F.col(c).alias(f"other_{c}") for c in packed.columns)).hint("merge"), "other_first")
    return pairs.mapInPandas(compare, "node long, links long, root long")


def vector_groups(rows: DataFrame, threshold: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``rows``.

    Rows of one label link if the cosine of their embeddings, in double precision, reaches the
    threshold; equal embeddings always do.  Rows without label or with an embedding that is
    null, zero or holds null or non-finite numbers link with nothing.  Embeddings of different
    lengths are never compared.  Repeated rows are separate vectors with the same result.
    """
    vectors = stored(distinct_vectors(rows), "vectors")
    found = None
    for (dims,) in vectors.select(F.size("v")).distinct().collect():
        axes = principal_axes(vectors, dims)
        part = _compared(stored(_tiles(vectors, axes), "tiles"), axes, threshold)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (vectors.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").selectExpr(
        "label", "v", "copies - 1 + coalesce(links, 0) AS n_links", "component_id")
    given = rows.select("vec_id", "label", F.expr("transform(embedding, x -> CAST(x AS double) + 0D)").alias("v"))
    return given.join(named, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.expr("CASE WHEN n_links IS NULL THEN vec_id ELSE component_id END").alias("component_id"),
        F.expr("n_links IS NULL OR vec_id <=> component_id").alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return vector_groups(read_table(spark, folder, "embeddings"))
