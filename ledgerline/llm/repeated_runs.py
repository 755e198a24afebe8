"""Periodic runs of words, found with suffix trees and collapsed to one period.

A run is a stretch of words that repeats with some smallest period and can't be extended on
either side.  Every run contains, for one of two opposite word orders, a longest Lyndon word as
its root.  So there are two candidates per word: its root is extended to the right by the
longest common extension of two suffixes and to the left by that of two prefixes.  Extensions
are depths of lowest common ancestors in Ukkonen trees of the text and of its reversal, looked
up in constant time over an Euler tour.

Trees cost some 10 microseconds and 400 bytes a word.  They are built only for the parts of a
text in which runs can lie: a run shifted by its period is equal to itself, so each of its
words lies in a window of words that the text has twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import read_table
from ledgerline.llm.words import byte_codes, utf8, window_hashes, word_hashes

# Fewest words in a run, and fewest times that it holds its period.
MIN_WORDS = 24
MIN_REPEATS = 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = "doc_id long, runs array<struct<start: long, length: long, period: long>>, " \
          "strongest struct<start: long, length: long, period: long>, collapsed string"


class SuffixTree:
    """Ukkonen's suffix tree of a list of positive codes, ended by a 0 of its own."""

    def __init__(self, codes: list[int]) -> None:
        text = [*codes, 0]
        self.size, width = len(text), max(text) + 1
        start, stop, link, suffix = [0], [0], [0], [-1]
        child: dict[int, int] = {}
        node = edge = length = remaining = 0
        for i, code in enumerate(text):
            waiting = 0
            remaining += 1
            while remaining:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i)
                    stop.append(self.size)
                    link.append(0)
                    suffix.append(i - remaining + 1)
                    if waiting:
                        link[waiting], waiting = node, 0
                else:
                    begin = start[below]
                    span = min(stop[below], i + 1) - begin
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    if text[begin + length] == code:
                        if waiting:
                            link[waiting] = node
                        length += 1
                        break
                    split = len(start)
                    start += (begin, i)
                    stop += (begin + length, self.size)
                    link += (0, 0)
                    suffix += (-1, i - remaining + 1)
                    child[key] = split
                    child[split * width + code] = split + 1
                    start[below] = begin + length
                    child[split * width + text[begin + length]] = below
                    if waiting:
                        link[waiting] = split
                    waiting = split
                remaining -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - remaining + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        self.below = np.fromiter(child.values(), np.int64, len(child))
        self.above, self.label = np.divmod(keys, width)
        self.suffix = np.array(suffix)
        self.parent = np.zeros(len(start), np.int64)
        self.parent[self.below] = self.above
        self.depth = self._depths(np.array(stop) - np.array(start))

    def _depths(self, lengths: np.ndarray) -> np.ndarray:
        """Length of the text from the root to each node, by doubling the steps upward."""
        depth, up = lengths, self.parent
        while up.any():
            depth, up = depth + depth[up], up[up]
        return depth

    def tour(self, backward: bool = False) -> np.ndarray:
        """Nodes in the order of an Euler tour's first visits; ``backward`` turns the order of words around."""
        label = np.where(self.label > 0, -self.label, self.label.min() - self.label.max() - 1) if backward else self.label
        # Children go on a stack, so the last one comes out first.
        order = np.lexsort((-label, self.above))
        below = self.below[order].tolist()
        first = np.searchsorted(self.above[order], np.arange(len(self.parent) + 1)).tolist()
        stack, visits = [0], []
        while stack:
            node = stack.pop()
            visits.append(node)
            if first[node] < first[node + 1]:
                stack += below[first[node]:first[node + 1]]
        return np.array(visits)

    def ranks(self, tour: np.ndarray) -> np.ndarray:
        """Place of each suffix among the leaves of ``tour``, which is its place in sorted order."""
        leaves = self.suffix[tour]
        ranks = np.empty(self.size, np.int64)
        ranks[leaves[leaves >= 0]] = np.arange(self.size)
        return ranks


class Extensions:
    """Longest common extension of any two suffixes, in constant time each."""

    def __init__(self, tree: SuffixTree, tour: np.ndarray) -> None:
        self.ranks = tree.ranks(tour)
        leaves = np.flatnonzero(tree.suffix[tour] >= 0)
        # After a leaf the tour goes on below the ancestor that the leaf shares with the next one.
        lows = tree.depth[tree.parent[tour[leaves[:-1] + 1]]]
        self.table = [lows]
        while (half := 1 << len(self.table) - 1) * 2 <= len(lows):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Extensions of the suffixes at ``a`` and ``b``, which differ pair by pair."""
        low, high = np.minimum(self.ranks[a], self.ranks[b]), np.maximum(self.ranks[a], self.ranks[b])
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << int(k))])
        return out


def _root_ends(ranks: np.ndarray) -> np.ndarray:
    """End of the longest Lyndon word that begins at each place: the next smaller suffix."""
    rank = ranks.tolist()
    ends = [0] * (len(rank) - 1)
    for i in range(len(ends) - 1, -1, -1):
        own, j = rank[i], i + 1
        while rank[j] > own:
            j = ends[j]
        ends[i] = j
    return np.array(ends, np.int64)


def all_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """(start, length, period) of every run of ``words``, by start, then period."""
    codes = np.unique(words, return_inverse=True)[1] + 1
    n = len(codes)
    tree = SuffixTree(codes.tolist())
    tour = tree.tour()
    right = Extensions(tree, tour)
    ends = np.concatenate([_root_ends(right.ranks), _root_ends(tree.ranks(tree.tour(backward=True)))])
    begins = np.tile(np.arange(n), 2)
    del tree
    turned = SuffixTree(codes[::-1].tolist())
    left = Extensions(turned, turned.tour())
    start = begins - left(n - begins, n - ends)
    period = ends - begins
    length = ends + right(begins, ends) - start
    found = length >= np.maximum(min_words, min_repeats * period)
    return np.unique(np.stack([start, period, length], axis=1)[found], axis=0)[:, [0, 2, 1]]


def _repetitive(words: np.ndarray, width: int) -> np.ndarray:
    """Edges of the maximal stretches that windows of ``width`` words found twice cover."""
    windows = window_hashes(words, width)
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order][1:] == windows[order][:-1])
    change = np.zeros(len(words) + 2, np.int64)
    twice = np.unique(np.concatenate([order[same], order[same + 1]]))
    change[twice + 1] += 1
    change[twice + width + 1] -= 1
    return np.flatnonzero(np.diff(np.cumsum(change) > 0))


def word_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """The runs of ``words`` with at least ``min_words`` words and ``min_repeats`` (2 or more) periods."""
    none = np.zeros((0, 3), np.int64)
    # What a run shares with itself one period later has at least this many words.
    width = max(1, min_words - min_words // min_repeats)
    if len(words) < min_words:
        return none
    edges = _repetitive(words, width)
    found = [all_runs(words[a:b], min_words, min_repeats) + (a, 0, 0)
             for a, b in zip(edges[::2], edges[1::2], strict=True) if b - a >= min_words]
    return np.concatenate(found) if found else none


def collapsed(data: bytes, runs: np.ndarray) -> bytes:
    """The words joined by one space, of each run only the first period."""
    words = data.split()
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(change)[:-1] == 0).tolist()))


def document_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """doc_id, ``runs`` (start, length, period), the ``strongest`` of them and the ``collapsed`` text.

    Words are maximal runs of characters other than ASCII white space, numbered from 0.  The
    strongest run holds its period most often; of equals the first one counts, then the one
    with the smaller period.  It is null where there is no run.  A null text counts as empty.
    Only ``doc_id`` and ``text`` are read; repeated rows give one result each.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                every, best, texts = [], [], []
                for text in part["text"]:
                    data = utf8(text.as_py())
                    runs = word_runs(word_hashes(byte_codes(data)), min_words, min_repeats)
                    rows = [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()]
                    every.append(rows)
                    best.append(max(rows, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]),
                                    default=None))
                    texts.append(collapsed(data, runs).decode("utf-8", "surrogatepass"))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(every, pa.list_(_RUN)), pa.array(best, _RUN), pa.array(texts, pa.string())],
                    names=["doc_id", "runs", "strongest", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, _RESULT)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return document_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("(1000 * strongest.length) div strongest.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Periodic runs of words in every document."""
    return run_digests(read_table(spark, folder, "documents"))
