"""Documents packed into training sequences by conflict-constrained best fit.

Open bins are ordered by the room they have left.  A piece goes to the fullest bin that still
holds it, unless the bin's bitmaps show a copy of the piece or too much of its source; then
the search moves on to the next fuller-than-needed bin until one is compatible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import read_table
from ledgerline.llm.words import byte_codes, utf8, word_starts

# Words a sequence holds, and pieces of one source that may share it.
CAPACITY = 2048
SOURCE_PIECES = 4
# Pieces packed together by one task; more only make the fit a little tighter.
SHARD_PIECES = 8192


def best_fit(sizes: np.ndarray, sources: np.ndarray, copies: np.ndarray, capacity: int = CAPACITY,
             source_pieces: int = SOURCE_PIECES) -> np.ndarray:
    """Bin of each piece, given in falling order of size.

    ``sources`` numbers the sources from 0.  ``copies`` numbers the groups of equal pieces, -1
    where there is no other.  Bins with equal room and equal bitmaps are interchangeable, so
    the search looks at one of them.
    """
    bins = np.empty(len(sizes), dtype=np.int64)
    by_room: dict[int, dict[tuple[int, int], list[int]]] = {}
    rooms = made = 0
    full_source = (1 << source_pieces) - 1
    for piece, (size, source, group) in enumerate(zip(sizes.tolist(), sources.tolist(), copies.tolist(), strict=True)):
        shift, copy_bit = source * source_pieces, 1 << group if group >= 0 else 0
        left, chosen = rooms >> size, None
        while left and chosen is None:
            room = size + (left & -left).bit_length() - 1
            chosen = next((key for key in by_room[room]
                           if not key[1] & copy_bit and (key[0] >> shift) & full_source != full_source), None)
            left &= left - 1
        if chosen is None:
            room, chosen, number = capacity, (0, 0), made
            made += 1
        else:
            same = by_room[room][chosen]
            number = same.pop()
            if not same:
                del by_room[room][chosen]
                if not by_room[room]:
                    rooms &= ~(1 << room)
        taken = (chosen[0] >> shift) & full_source
        key = (chosen[0] | ((taken << 1 | 1) << shift), chosen[1] | copy_bit)
        if room > size:
            by_room.setdefault(room - size, {}).setdefault(key, []).append(number)
            rooms |= 1 << (room - size)
        bins[piece] = number
    return bins


def _pieces(docs: DataFrame, capacity: int, texts: bool) -> DataFrame:
    """Documents cut into pieces of at most ``capacity`` words, with their text if asked for."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, source, copy in batch.itertuples(index=False):
                data = utf8(text)
                starts = word_starts(byte_codes(data))
                ends = [*starts[capacity::capacity].tolist(), len(data)]
                for k, end in enumerate(ends):
                    part = data[0 if k == 0 else ends[k - 1]:end].decode("utf-8", "surrogatepass") if texts else None
                    first = k * capacity
                    rows.append((doc_id, source, copy, first, min(len(starts) - first, capacity), part))
            out = pd.DataFrame(rows, columns=["doc_id", "source", "copy", "first_word", "n_words", "text"])
            yield out.astype({"doc_id": "Int64"})

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("source").alias("source"),
                        F.xxhash64("text").alias("copy"))
    # Ids travel as text: pandas would turn a column of longs with nulls into floats.
    return given.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        cut, "doc_id long, source long, copy long, first_word long, n_words long, text string")


def _packed(docs: DataFrame, capacity: int, source_pieces: int, shard_pieces: int, texts: bool) -> DataFrame:
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.length("text")).alias("chars")).first()
    shards = 1 + (size.rows + (size.chars or 0) // (2 * capacity)) // shard_pieces

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _by_shard(batches):
            part = part.sort_values(["n_words", "copy", "doc_id", "first_word"], ascending=[False, True, True, True],
                                    ignore_index=True)
            same = part.groupby(["copy", "first_word"])["n_words"]
            copies = np.where(same.transform("size") > 1, same.ngroup(), -1)
            copies[copies >= 0] = np.unique(copies[copies >= 0], return_inverse=True)[1]
            bins = best_fit(part["n_words"].to_numpy(), pd.factorize(part["source"])[0], copies, capacity, source_pieces)
            part["bin_id"] = part["shard"].astype("int64") * (1 << 32) + bins
            part["doc_id"] = part["doc_id"].astype("Int64")
            if texts:
                yield (part.groupby("bin_id").agg(n_words=("n_words", "sum"), doc_ids=("doc_id", list),
                                                  texts=("text", list)).reset_index())
            else:
                yield part.assign(place=part.groupby("bin_id").cumcount())[
                    ["bin_id", "place", "doc_id", "first_word", "n_words"]]

    dealt = (_pieces(docs, capacity, texts).withColumn("shard", F.expr(f"pmod(xxhash64(doc_id, copy, first_word), {shards}L)"))
             .withColumn("doc_id", F.col("doc_id").cast("string")))
    return dealt.repartition("shard").sortWithinPartitions("shard").mapInPandas(
        pack, "bin_id long, n_words long, doc_ids array<long>, texts array<string>" if texts else
        "bin_id long, place long, doc_id long, first_word long, n_words long")


def packed(docs: DataFrame, capacity: int = CAPACITY, source_pieces: int = SOURCE_PIECES,
           shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """(bin_id, place, doc_id, first_word, n_words) for every piece of every document.

    A document longer than a sequence is cut into full pieces and a rest; nothing is dropped.
    A bin never holds two copies of one text, nor more than ``source_pieces`` pieces of one
    source.  A null source counts as a source.  A document without words is one piece of no
    words, in a bin like any other.  Repeated rows are packed as copies.
    """
    return _packed(docs, capacity, source_pieces, shard_pieces, False)


def sequences(docs: DataFrame, capacity: int = CAPACITY, source_pieces: int = SOURCE_PIECES,
              shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """The packed bins themselves: bin_id, n_words, and the doc_ids and texts of their pieces."""
    return _packed(docs, capacity, source_pieces, shard_pieces, True)


def _by_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole shards from batches in shard order."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for shard, part in batch.groupby("shard"):
            if held and held[0]["shard"].iloc[0] != shard:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(part)
    if held:
        yield pd.concat(held, ignore_index=True)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 words."""
    return packed(read_table(spark, folder, "documents"))
