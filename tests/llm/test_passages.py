"""Repeated passages in small made-up documents."""

import random

import numpy as np

from ledgerline.llm.passages import chunks, deduplicated, gear_hashes, without_repeated_passages
from ledgerline.llm.words import byte_codes


def prose(r, words):
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) + r.choice(["", "", "", "", "", "."]) for _ in range(words))


def test_gear_hash_is_the_rolling_one():
    codes = byte_codes(bytes(random.Random(1).randbytes(300)))
    one = gear_hashes(codes)
    for at in (5, 40, 299):
        assert one[at] == gear_hashes(codes[max(0, at - 31):at + 1])[-1]


def test_insertions_move_no_other_chunk():
    r = random.Random(2)
    text = prose(r, 400)
    a, b = (set(chunks(byte_codes(t.encode()))[2].tolist()) for t in (text, "new words here " + text[:900] + "x y " + text[900:]))
    assert len(a - b) <= 3


def test_passages_stay_in_the_first_document_only(spark):
    r = random.Random(4)
    passage, short = prose(r, 70), "A short shared line of ten words is left alone."
    rows = [(i, f"{prose(r, 60)}. {passage}. {prose(r, 60)}. {short} {prose(r, 50)}", i) for i in range(1, 9)]
    clean = [(i, f"{prose(r, 80)}. {short}\n{prose(r, 40)}", 0) for i in range(20, 24)]
    odd = [(30, None, 0), (31, "", 0), (32, " \n", 0), (33, rows[0][1], 0), (None, rows[0][1], 0), (34, "é " * 3, 0)]
    docs = spark.createDataFrame(rows + clean + odd, "doc_id long, text string, kept_text int")
    got = {r.row.doc_id: r for r in deduplicated(docs).collect()}
    assert len(got) == len(rows + clean + odd)
    for i, text, _ in [rows[0], *clean, *odd[:3], odd[4], odd[5]]:
        assert got[i].kept_text == text and got[i].n_removed == 0
    words = passage.split()
    for i, _, _ in rows[1:]:
        left = got[i].kept_text
        assert short in left and 40 <= got[i].n_removed <= 90
        assert not any(" ".join(words[k:k + 25]) in left for k in range(len(words) - 24))
    assert got[33].kept_text == ""
    left = without_repeated_passages(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(got) - {33}


def test_passages_in_text_without_sentence_marks(spark):
    r = random.Random(8)
    plain = lambda words: prose(r, words).replace(".", "")
    rows = []
    for i in range(0, 400, 2):
        passage = plain(51)
        rows += [(i, f"{plain(40)} {passage} {plain(40)}"), (i + 1, f"{plain(40)} {passage} {plain(40)}")]
    got = {x.row.doc_id: x.n_removed for x in
           deduplicated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == 0 and 25 <= got[i + 1] <= 51 for i in range(0, 400, 2))


def held_in_a_row(words, earlier, least):
    """Places of ``words`` inside ``least`` words in a row that one of the ``earlier`` texts has."""
    known = {tuple(e[i:i + least]) for e in earlier for i in range(len(e) - least + 1)}
    return {i + k for i in range(len(words) - least + 1) if tuple(words[i:i + least]) in known for k in range(least)}


def test_only_what_one_earlier_document_holds_in_a_row_is_cut(spark):
    r = random.Random(9)
    sentences = [prose(r, r.randint(6, 24)).replace(".", "") + "." for _ in range(60)]
    rows = [(i, " ".join(r.choices(sentences, k=r.randint(1, 8)))) for i in range(400)]
    a, b, c = (prose(r, 10).replace(".", "") + "." for _ in range(3))
    rows += [(1000, f"{a} {b}"), (1001, f"{b} {c}"), (1002, f"{a} {b} {c}"), (1003, f"{a} {b} {c}")]
    got = {x.row.doc_id: x for x in deduplicated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_removed for i in range(1000, 1004)] == [0, 0, 0, 30]
    earlier, cut, repeated = [], 0, 0
    for i, text in rows[:400]:
        words = text.split()
        # An earlier place of the same text counts too.
        may_go = held_in_a_row(words, earlier, 25) | (held_in_a_row(words, [words], 25) if len(set(words)) < len(words) else set())
        kept = got[i].kept_text.split()
        assert len(words) - len(kept) == got[i].n_removed <= len(may_go)
        # Passages of 50 words and more are found whatever their place, shorter ones often.
        long = held_in_a_row(words, earlier, 50)
        assert got[i].n_removed >= 0.8 * len(long)
        cut, repeated = cut + got[i].n_removed, repeated + len(held_in_a_row(words, earlier, 25))
        earlier.append(words)
    assert cut > 0.8 * repeated


def test_repeats_inside_one_text_and_empty_table(spark):
    passage = prose(random.Random(6), 60)
    docs = spark.createDataFrame([(1, f"{passage}\n{passage}\nend")], "doc_id long, text string")
    assert deduplicated(docs).first().kept_text == f"{passage}\nend"
    assert deduplicated(docs.limit(0)).count() == 0
    assert len(chunks(np.zeros(0, dtype=np.uint8))[0]) == 0
