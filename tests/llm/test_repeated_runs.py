"""Periodic runs against a search through all periods of small made-up texts."""

import random

import numpy as np
import pytest

from ledgerline.llm.repeated_runs import document_runs, run_digests, word_runs

SCHEMA = "doc_id long, text string, Runs string"


def expected(words, min_words=24, min_repeats=3):
    """(start, length, period) by comparing the words with themselves at every distance."""
    n, found = len(words), []
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_repeats * period):
                part = words[start:start + length]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(r):
    words = [r.choice("abc"[:r.choice([1, 2, 3])]) for _ in range(r.randrange(90))]
    if len(words) > 10 and r.random() < 0.5:
        period = r.randrange(1, 9)
        for i in range(r.randrange(len(words)) + period, len(words)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("limits", [(24, 3), (2, 2), (5, 2), (9, 4)])
def test_runs_equal_those_of_every_period(limits):
    r = random.Random(5)
    for _ in range(400):
        words = made_up(r)
        codes = np.array([ord(w) for w in words], dtype=np.uint64) * np.uint64(1 << 40)
        assert [tuple(x) for x in word_runs(codes, *limits).tolist()] == expected(words, *limits)


def test_documents(spark):
    r = random.Random(6)
    rows = [(i, " \n".join(made_up(r)), "x") for i in range(100)]
    odd = [(200, None, None), (201, "", None), (202, " \t ", None), (None, "spam " * 30, None), (203, "a b " * 24, None), rows[0]]
    got = {(x.doc_id, x.collapsed): x for x in document_runs(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    for doc_id, text, _ in rows:
        words = text.split()
        runs = expected(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        row = got[doc_id, " ".join(w for i, w in enumerate(words) if i not in dropped)]
        assert [tuple(x) for x in row.runs] == runs
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert (tuple(row.strongest) if row.strongest else None) == best
    assert [got[i, ""].runs for i in (200, 201, 202)] == [[], [], []]
    assert tuple(got[None, "spam"].strongest) == (0, 30, 1)
    # A no-break space is part of a word.
    assert tuple(got[203, "a b"].strongest) == (0, 24, 1)


def test_digests_and_an_empty_table(spark):
    rows = run_digests(spark.createDataFrame([(1, "no no " * 20, "x"), (2, "once", "x")], SCHEMA)).collect()
    first, second = sorted(rows)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 0, 40, 1, 40000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert second.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_very_long_repetition():
    words = np.tile(np.arange(1000, dtype=np.uint64), 40)
    assert word_runs(words).tolist() == [[0, 40000, 1000]]
