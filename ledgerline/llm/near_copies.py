"""Near-duplicate documents by MinHash with tensored banding, verified on full shingle sets.

A plain banded index with L tables of 2r hash values each computes 2rL MinHash values.  Here
m small collections of r values are computed and every *pair* of collections forms a table
key, so m(m-1)/2 tables need only rm values: about the square root of the work.

Each bucket first compares its members with its most central one.  Texts of one bucket that are
still unconnected after that meet in tiles of bounded size.  There a short parity map of each
set bounds the similarity from above, so only pairs that may well be similar leave a tile and
have their full sets compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.frames import PICKED_IDS, read_table, stored, with_ids
from ledgerline.llm.words import byte_codes, mixed, shingle_set, utf8, window_hashes
from ledgerline.operators.common import bounded_broadcast

ROWS = 2
MAX_MISS = 2e-4
PARITY_BITS = 2048
# Texts of one part of a bucket; a tile holds one part or two.
TILE = 256
# Tiles sent to a Python worker at once, each of up to 150 kB.
TILES_AT_ONCE = 200


def collection_count(similarity: float, rows: int = ROWS, max_miss: float = MAX_MISS) -> int:
    """Fewest collections for which a pair at the threshold misses every table this rarely."""
    p, m = similarity ** rows, 2
    while (1 - p) ** m + m * p * (1 - p) ** (m - 1) > max_miss:
        m += 1
    return m


def collection_keys(shingles: np.ndarray, collections: int, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per collection of ``rows`` MinHash values."""
    factors = mixed(np.arange(1, collections * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.array([(shingles * f).min() for f in factors]).reshape(collections, rows)
    return window_hashes(least.reshape(-1), rows)[::rows].view(np.int64)


def signatures(docs: DataFrame, words: int, collections: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and its collection keys."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_set(byte_codes(utf8(text), fold=True), words)
                rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                             collection_keys(s, collections) if len(s) else None))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "keys"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64"))[["doc_id", "n_shingles", "digest", "keys"]]

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, digest binary, keys array<long>")


def parity_map(shingles: np.ndarray) -> bytes:
    """One bit per residue of the hashes, set if an odd number of shingles has it.

    The bits in which two maps differ are at most as many as the shingles only one set has.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Digest, full shingle set and parity map of every document."""
    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                sets = [shingle_set(byte_codes(utf8(t), fold=True), words) for t in batch["text"][at:at + 500]]
                yield pd.DataFrame({"digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                                    "shingles": [s.view(np.int64) for s in sets],
                                    "parity": [parity_map(s) for s in sets]})

    return docs.select("text").mapInPandas(full, "digest binary, shingles array<long>, parity binary")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("s"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("t"))
    common = F.size(F.array_intersect("s", "t")).alias("common")
    return (pairs.join(a, "a").join(b, "b")
            .select("a", "b", common, (F.size("s") + F.size("t")).alias("both"))
            .where(f"100 * common >= {percent} * (both - common)").select("a", "b"))


def document_classes(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct ``words``-word shingles (A-Z in lower
    case) have at least the given Jaccard similarity, in whole percent.  ``component_id`` is
    the smallest doc_id that links lead to.  A document without words links with nothing.  A
    text of fewer words is one shingle.  Repeated rows get the same class; rows without
    doc_id are compared too, and have no id to offer as their class's.
    """
    percent = round(100 * similarity)
    signed = stored(signatures(docs, words, collection_count(similarity)), "signatures")
    nodes = stored(signed.where("n_shingles > 0").groupBy("digest")
                   .agg(F.first("n_shingles").alias("n"), F.first("keys").alias("keys"),
                        F.min("doc_id").alias("least_id"), F.max("doc_id").alias("some_id"))
                   .withColumn("node", F.monotonically_increasing_id()), "texts")
    members = stored(_members(nodes, collection_count(similarity)), "buckets")
    links = _links(docs, signed, nodes, members, words, percent)
    named = nodes.select("digest", "node", "least_id").join(components(links), "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = named.join(least, "component").select("digest", "component_id")
    return (signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .withColumn("component_id", F.expr("CASE WHEN n_shingles = 0 THEN doc_id ELSE component_id END"))
            .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept")))


def _members(nodes: DataFrame, collections: int) -> DataFrame:
    """(key, node) for every table key that at least two texts share."""
    keys = F.array(*(F.xxhash64(F.lit(i), F.lit(j), F.col("keys")[i], F.col("keys")[j])
                     for i, j in combinations(range(collections), 2)))
    rows = nodes.select("node", F.explode(keys).alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    return rows.join(shared, "key")


def _links(docs: DataFrame, signed: DataFrame, nodes: DataFrame, members: DataFrame, words: int,
           percent: int) -> DataFrame:
    found = members.select("node").distinct()
    wanted = stored(nodes.join(found, "node").select("node", "digest", "n", "keys", "some_id"), "candidates")
    texts = with_ids(docs.where("doc_id IS NOT NULL"), wanted.withColumnRenamed("some_id", "doc_id"))
    if wanted.where("some_id IS NULL").limit(1).count():
        texts = texts.unionByName(docs.where("doc_id IS NULL"))
    sets = stored(shingle_sets(texts, words).join(wanted.select("digest", "node"), "digest")
                  .dropDuplicates(["node"]).select("node", "shingles", "parity"), "sets")
    # Shingles that no other candidate has can't be shared, so they bound every similarity.
    alone = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("texts"), F.min("node").alias("node")).where("texts = 1")
             .groupBy("node").agg(F.count("*").alias("alone")))
    sized = wanted.select("node", "n").join(alone, "node", "left").selectExpr(
        "node", "n", "n - coalesce(alone, 0) AS m").where(f"100 * m >= {percent} * n")
    rows = stored(members.join(sized, "node"), "members")
    able = f"least(m, other_m) * {100 + percent} >= {percent} * (n + other_n)"
    centre = rows.groupBy("key").agg(F.min(F.struct((-F.col("m") / F.col("n")).alias("x"), "node", "n", "m")).alias("c"))
    led = rows.join(centre.selectExpr("key", "c.node AS centre", "c.n AS other_n", "c.m AS other_m"), "key")
    first = stored(_verified(led.where(f"node <> centre AND {able}")
                             .selectExpr("greatest(node, centre) AS a", "least(node, centre) AS b").distinct(),
                             sets, percent), "first_links")
    # What its centre didn't connect: members of one bucket that lie in different components.
    known = components(first)
    joined = rows.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = joined.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    still_open = stored(joined.join(split.select("key"), "key").select("node", "n", "m", "component").distinct(), "open_texts")
    described = still_open.join(wanted.select("node", "keys"), "node").join(sets.select("node", "parity"), "node")
    rest = stored(_close_pairs(described, percent), "close_pairs", TILES_AT_ONCE)
    return known.selectExpr("node AS a", "component AS b").union(_verified(rest, sets, percent))


def _close_pairs(texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a collection key and may be similar.

    Texts that share a key are dealt to parts of about ``TILE``, and every two parts meet in a
    tile.  Similar sets differ in few shingles, so their parity maps differ in as few bits.
    """
    rows = texts.select(F.posexplode("keys").alias("collection", "key"), "node", "n", "m", "component", "parity")
    groups = (rows.groupBy("collection", "key")
              .agg(F.count("*").alias("size"), F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
              .selectExpr("collection", "key", f"CAST(ceil(size / {TILE}) AS int) AS parts"))
    dealt = (rows.join(groups, ["collection", "key"]).withColumn("part", F.expr("pmod(hash(node), parts)"))
             .withColumn("other", F.expr("explode(sequence(0, parts - 1))")))
    tiles = (dealt.groupBy("collection", "key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
             .agg(F.collect_list(F.struct("node", "n", "m", "component", "part", "parity")).alias("texts")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, p, q in zip(batch.column("texts"), batch.column("p").to_pylist(), batch.column("q").to_pylist()):
                a, b = _close_in_tile(tile.values, p == q, percent)
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    return tiles.select("p", "q", "texts").mapInArrow(compare, "a long, b long").distinct()


def _close_in_tile(texts: pa.StructArray, one_part: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    node, n, m, component, part = (texts.field(c).to_numpy(zero_copy_only=False)
                                   for c in ("node", "n", "m", "component", "part"))
    both = n[:, None] + n
    able = (np.minimum(m[:, None], m) * (100 + percent) >= percent * both) & (component[:, None] != component)
    a, b = np.nonzero(np.triu(able if one_part else able & (part[:, None] != part), 1))
    maps = np.frombuffer(b"".join(texts.field("parity").to_pylist()), np.uint64).reshape(len(node), -1)
    close = [np.bitwise_count(maps[a[i:i + 10_000]] ^ maps[b[i:i + 10_000]]).sum(axis=1, dtype=np.int64)
             for i in range(0, len(a), 10_000)]
    near = np.concatenate([np.zeros(0, np.int64), *close]) * (100 + percent) <= (100 - percent) * both[a, b]
    return node[a[near]], node[b[near]]


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their three-word shingles."""
    return document_classes(read_table(spark, folder, "documents"), words=3, similarity=0.85)


def one_of_each(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest doc_id.

    Documents without words and columns of any name pass unchanged.  Rows that repeat a kept
    doc_id are dropped too.
    """
    classes = stored(document_classes(docs, words, similarity), "classes")
    dropped = classes.where("NOT kept").select("doc_id").distinct()
    left = docs.join(bounded_broadcast(dropped, limit=PICKED_IDS), "doc_id", "left_anti").select(*docs.columns)
    repeated = classes.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if not repeated.limit(1).count():
        return left
    return left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id IS NULL"))
