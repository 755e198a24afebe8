"""Repeated passages removed by content-defined chunking.

A gear rolling hash over the last 16 bytes chooses chunk ends among word ends: the least hash
of any eight in a row ends a chunk, and so do sentences and lines.  Where a chunk ends depends
on the text around it alone, so text inserted or removed elsewhere moves no other chunk, and no
chunk is longer than eight words.  Few words are thus lost at the ends of a passage that begins
and ends in mid-sentence.

Single chunks recur by chance, so what is compared over all documents is the digest of whole
neighbouring chunks that have the words of a passage between them.  A stretch that one earlier
document holds in a row is cut out; the first document that has it keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.frames import read_table, stored
from ledgerline.llm.words import (
    BYTE_VALUES, byte_codes, segment_hashes, stretch_hashes, utf8, word_ends, word_hashes, word_starts,
)

# Fewest words in a row that count as a repeated passage.
PASSAGE_WORDS = 25
_GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)
# Most words in a chunk, as a power of two.
_LONGEST = 3
# These bits of a gear hash depend on the last 16 bytes alone.
_MASK = np.uint32(0xFFFF)
_STOPS = np.zeros(256, dtype=np.bool_)
_STOPS[list(b".!?")] = True


def gear_hashes(codes: np.ndarray) -> np.ndarray:
    """At each byte the gear hash of the 32 bytes up to it, by doubling the window."""
    h = _GEAR[codes]
    for shift in (1, 2, 4, 8, 16):
        if len(h) > shift:
            longer = h.copy()
            longer[shift:] += h[:-shift] << np.uint32(shift)
            h = longer
    return h


def least_of_any(values: np.ndarray, power: int = _LONGEST) -> np.ndarray:
    """Where a value is the least of some ``2 ** power`` values in a row."""
    width = 1 << power
    if len(values) < width:
        return np.zeros(len(values), dtype=np.bool_)
    least = values
    for k in range(power):
        least = np.minimum(least[:-(1 << k)], least[1 << k:])
    # The greatest of the minima of all rows that a value is in.
    most = np.pad(least, width - 1)
    for k in range(power):
        most = np.maximum(most[:-(1 << k)], most[1 << k:])
    return values == most


def chunks(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of words and digest of each chunk of words."""
    starts = word_starts(codes)
    if not len(starts):
        return starts, starts, np.zeros(0, dtype=np.uint64)
    words = word_hashes(codes, starts)
    gear = gear_hashes(codes)
    breaks = np.concatenate(([0], np.cumsum(codes == 10)))
    before = word_ends(codes)[:-1]
    stops = _STOPS[codes[before]] | (breaks[starts[1:]] > breaks[before])
    ends = stops | least_of_any(np.where(stops, np.uint32(0), (gear[before] & _MASK) + np.uint32(1)))
    first = np.concatenate(([0], np.flatnonzero(ends) + 1))
    return starts[first], np.diff(np.append(first, len(starts))), segment_hashes(words, first)


def stretches(sizes: np.ndarray, digests: np.ndarray, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """From each chunk on, the fewest chunks with ``passage_words`` words: where they end, and their digest.

    The last chunks of a text, which have fewer words between them, begin no stretch.
    """
    total = np.concatenate(([0], np.cumsum(sizes)))
    ends = np.searchsorted(total, total[:-1] + passage_words)
    ends = ends[ends < len(total)]
    return ends, stretch_hashes(digests, np.arange(len(ends)), ends)


def without_repeats(text: str | None, repeated: np.ndarray, passage_words: int = PASSAGE_WORDS) -> tuple[str | None, int]:
    """The text without repeated stretches, and how many words went.

    A stretch is repeated if an earlier document has it or an earlier place of this text.
    """
    data = utf8(text)
    at, sizes, digests = chunks(byte_codes(data))
    ends, found = stretches(sizes, digests, passage_words)
    known = np.ones(len(found), dtype=np.bool_)
    known[np.unique(found, return_index=True)[1]] = False
    known |= np.isin(found, repeated)
    if not known.any():
        return text, 0
    change = np.zeros(len(at) + 2, dtype=np.int64)
    np.add.at(change, np.flatnonzero(known) + 1, 1)
    np.add.at(change, ends[known] + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0))
    stops, parts, last = np.append(at, len(data)), [], 0
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        parts.append(data[last:stops[start]])
        last = stops[end]
    gone = sum(int(sizes[start:end].sum()) for start, end in zip(edges[::2], edges[1::2], strict=True))
    return b"".join([*parts, data[last:]]).decode("utf-8", "surrogatepass"), gone


def _stretch_table(docs: DataFrame, passage_words: int) -> DataFrame:
    """Distinct (digest, doc_id) of all stretches."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in range(0, len(batch), 1000):
                found = [np.unique(stretches(*chunks(byte_codes(utf8(t)))[1:], passage_words)[1]) for t in batch["text"][s:s + 1000]]
                ids = np.repeat(batch["doc_id"].to_numpy()[s:s + 1000], [len(f) for f in found])
                yield pd.DataFrame({"digest": np.concatenate(found).view(np.int64), "doc_id": ids})

    return (docs.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS long) AS doc_id", "text")
            .mapInPandas(cut, "digest long, doc_id long"))


def deduplicated(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``kept_text`` and ``n_removed`` words per document.

    The document with the smallest doc_id keeps a passage.  Rows without doc_id are neither
    compared nor changed across documents, null and empty texts stay as they are, and rows
    that repeat a doc_id are compared as one document.
    """
    table = stored(_stretch_table(docs, passage_words), "stretches")
    shared = (table.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("digest", "first"))
    repeated = (table.join(shared, "digest").where("doc_id > first").groupBy("doc_id")
                .agg(F.collect_set("digest").alias("repeated")))

    @pandas_udf("kept_text string, n_removed long")
    def cleaned(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        none = np.zeros(0, dtype=np.uint64)
        rows = [without_repeats(t, none if r is None else np.asarray(r, dtype=np.int64).view(np.uint64), passage_words)
                for t, r in zip(texts, repeats, strict=True)]
        return pd.DataFrame(rows, columns=["kept_text", "n_removed"])

    # A deterministic function would run a second time for a later filter on its result.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return (rows.join(repeated, "doc_id", "left").select("row", cleaned.asNondeterministic()("row.text", "repeated").alias("c"))
            .select("row", "c.*"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated passages cut out."""
    return (deduplicated(read_table(spark, folder, "documents"))
            .select("row.doc_id", F.col("kept_text").alias("text"), "n_removed"))


def with_text(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Columns of ``docs`` from ``rows`` with ``kept_text`` as text; emptied documents go."""
    columns = [F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.where(r"n_removed = 0 OR kept_text RLIKE '[^\\x20\\x09-\\x0D]'").select(*columns)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; a document that was nothing else goes."""
    return with_text(docs, deduplicated(docs))
