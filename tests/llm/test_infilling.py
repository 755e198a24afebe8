"""Fill-in-middle examples against cuts found by splitting, and restored exactly."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.infilling import Units, WaveletMatrix, arranged, infilling_examples, restored

SCHEMA = "doc_id long, text string, Form string"
PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"[^ \t-\r]*[ \t-\r]|[^ \t-\r]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+"}


def made_up(r):
    return "".join(r.choices("ab.\n !é\U0001f600\t", k=r.choice([0, 1, 5, 40, 700])))


@pytest.mark.parametrize("unit", PATTERNS)
def test_cuts_equal_those_of_a_split(unit):
    r = random.Random(1)
    for _ in range(150):
        text = made_up(r)
        parts = re.findall(PATTERNS[unit], text)
        units = Units(text, unit)
        assert units.count == len(parts)
        for k in range(len(parts) + 1):
            assert units.cut(k) == len("".join(parts[:k]))


def test_ranks_equal_counts():
    r = np.random.default_rng(3)
    symbols = r.integers(0, 4, 1111).astype(np.uint8)
    matrix = WaveletMatrix(symbols, 2)
    for upto in (0, 1, 7, 8, 255, 256, 257, 1000, 1111):
        assert [matrix.rank(s, upto) for s in range(4)] == [int((symbols[:upto] == s).sum()) for s in range(4)]


def expected(doc_id, text):
    parts = re.findall(PATTERNS["line"], text or "")
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text):
        return len(parts), "plain", None, None, text or ""
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    p, m, s = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    spm = h[3] % 100 < 50
    return len(parts), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_examples_and_restored_texts(spark):
    r = random.Random(2)
    rows = [(i, made_up(r), "x") for i in range(120)]
    rows += [(200, None, None), (201, "", None), (202, "a <M> b\nc", None), (203, "<\nP>\n<S\n", None), (204, "\n\n\n", None), rows[1]]
    docs = infilling_examples(spark.createDataFrame(rows, SCHEMA))
    got = docs.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((x.doc_id, x.n, x.form, x.prefix_chars or 0, x.middle_chars or 0, x.output, x.back) for x in got) == sorted(
        (i, *(0 if v is None else v for v in expected(i, t)), t or "") for i, t, _ in rows)
    assert all(x.prefix_chars is None for x in got if x.form == "plain")


def test_share_and_missing_ids(spark):
    forms = [arranged("a\nb\nc", i, percent=30)[1] for i in range(1000)]
    assert 600 < forms.count("plain") < 800 and {"psm", "spm"} < set(forms)
    assert infilling_examples(spark.createDataFrame([(None, "a\nb", "x")], SCHEMA)).count() == 1
    assert infilling_examples(spark.createDataFrame([], SCHEMA)).count() == 0
