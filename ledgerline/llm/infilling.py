"""Fill-in-middle examples: texts cut in three at unit boundaries and put in another order.

A text's characters fall into a few classes, and a wavelet matrix over the classes answers how
many characters of a class lie before any place.  Sums of these ranks count the units (lines,
words or sentences) that end before it, and bisection on them finds both cuts.  The matrix
keeps one bit a character and level, and one count for each 256 of them.

Which texts are turned round, where they are cut and how they are ordered depends on a digest
of the seed and the document's id alone, so a rerun gives the same examples.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)

# Character classes, and which of them end a unit of each kind.
OTHER, LINE_FEED, BLANK, STOP = range(4)
UNIT_ENDS = {"line": (LINE_FEED,), "word": (LINE_FEED, BLANK), "sentence": (LINE_FEED, STOP)}
_CLASSES = np.zeros(128, np.uint8)
_CLASSES[10] = LINE_FEED
_CLASSES[[9, 11, 12, 13, 32]] = BLANK
_CLASSES[list(b".!?")] = STOP
_BLOCK = 8


class WaveletMatrix:
    """Ranks over symbols of ``bits`` bits: one row of bits per level, zeros sorted before ones."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.size, self.levels = len(symbols), []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(np.bool_)
            each = np.add.reduceat(ones, np.arange(0, len(ones), 1 << _BLOCK), dtype=np.int64) if len(ones) else []
            self.levels.append((np.packbits(ones), np.concatenate(([0], np.cumsum(each, dtype=np.int64))),
                                len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, counts: np.ndarray, upto: int) -> int:
        block, rest = upto >> _BLOCK, upto & 7
        n = int(counts[block]) + int(np.bitwise_count(packed[block << _BLOCK - 3:upto >> 3]).sum())
        return n + (int(packed[upto >> 3]) >> 8 - rest).bit_count() if rest else n

    def rank(self, symbol: int, upto: int) -> int:
        """How many of the first ``upto`` symbols are ``symbol``."""
        low, high = 0, upto
        for k, (packed, counts, zeros) in enumerate(self.levels):
            a, b = self._ones(packed, counts, low), self._ones(packed, counts, high)
            low, high = (zeros + a, zeros + b) if symbol >> len(self.levels) - 1 - k & 1 else (low - a, high - b)
        return high - low


class Units:
    """Boundaries of a text's units; a rest without an end of its own is a unit too."""

    def __init__(self, text: str, unit: str = "line") -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = np.where(points < 128, _CLASSES[np.minimum(points, 127)], np.uint8(OTHER))
        self.matrix, self.ends = WaveletMatrix(classes, 2), UNIT_ENDS[unit]
        self.whole = self.before(len(text))
        self.count = self.whole + (len(text) > 0 and int(classes[-1]) not in self.ends)

    def before(self, place: int) -> int:
        """Units that end within the first ``place`` characters."""
        return sum(self.matrix.rank(c, place) for c in self.ends)

    def cut(self, units: int) -> int:
        """Characters that the first ``units`` units take up."""
        if units > self.whole:
            return self.matrix.size
        return bisect_left(range(self.matrix.size + 1), units, key=self.before)


def arranged(text: str, doc_id: int | None, unit: str = "line", seed: int = 7, percent: int = 100,
             suffix_first_percent: int = 50) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of prefix and middle, and the rearranged text.

    Four numbers from a digest of seed and id decide: the first two where the text is cut, the
    third whether it is, and the fourth which part comes first.
    """
    units = Units(text, unit)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, whether, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or whether % 100 >= percent:
        return units.count, "plain", None, None, text
    a, b = sorted((units.cut(one % (units.count + 1)), units.cut(two % (units.count + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return units.count, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.count, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def infilling_examples(docs: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100,
                       suffix_first_percent: int = 50) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output per row of ``docs``.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain: the text as
    it is, if it is empty, holds one of the marks or isn't among the ``percent`` chosen.  A null
    text counts as empty, a null doc_id as an empty one.  Only ``doc_id`` and ``text`` are read;
    repeated rows give equal results.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [arranged(t.as_py() or "", i.as_py(), unit, seed, percent, suffix_first_percent)
                        for i, t in zip(part["doc_id"], part["text"], strict=True)]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        turn, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an example, from its output and form alone."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-middle example, with digests of it and of the text restored from it."""
    examples = infilling_examples(read_table(spark, folder, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
