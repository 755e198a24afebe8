"""Recurring line templates in small made-up documents."""

import random

import pytest

from ledgerline.llm.templates import deduplicated_lines, without_recurring_lines


def test_templates_stay_in_the_first_document_only(spark):
    r = random.Random(1)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    own = lambda: " ".join(word() for _ in range(12))
    rows = [(i, f"{own()}\nPosted by user {word()} on day {i} of the year\n{own()}\n\nAll rights reserved.", "x")
            for i in range(1, 31)]
    few = [(100 + i, f"{own()}\nSeen in three documents only.", "x") for i in range(3)]
    odd = [(200, None, "x"), (201, "", "x"), (202, "\n \n", "x"), (203, "All rights reserved.", "x"),
           (None, "All rights reserved.", "x")]
    docs = spark.createDataFrame(rows + few + odd, "doc_id long, text string, line string")
    got = {x.row.doc_id: (x.kept_text, x.n_removed) for x in deduplicated_lines(docs).collect()}
    assert len(got) == len(rows + few + odd)
    for i, text, _ in [rows[0], *few, *odd[:3], odd[4]]:
        assert got[i] == (text, 0)
    for i, text, _ in rows[1:]:
        lines = text.split("\n")
        assert got[i] == ("\n".join([lines[0], lines[2], ""]), 13)
    assert got[203] == ("", 3)
    left = without_recurring_lines(docs)
    assert left.columns == docs.columns and {x.doc_id for x in left.collect()} == set(got) - {203}


@pytest.mark.parametrize("n", [500, 20_000])
def test_common_values_of_variable_fields_hide_no_template(spark, n):
    r = random.Random(3)
    rows = [(i, f"Posted in the s{'abcdefghij'[r.randrange(10)]}{'abcdefghij'[r.randrange(10)]} section by "
                f"{'abcdefghij'[r.randrange(10)]}{'abcdefghij'[r.randrange(10)]}") for i in range(n)]
    got = deduplicated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [x.row.doc_id for x in got.where("n_removed = 0").collect()] == [0]


@pytest.mark.parametrize("n", [300, 30_000])
def test_templates_that_begin_with_names_go(spark, n):
    # Made-up bylines.
    r = random.Random(4)
    name = lambda: "".join(r.choices("abcde", k=2)).title()
    docs = spark.createDataFrame([(i, f"By {name()} {name()} for the daily news team") for i in range(n)], "doc_id long, text string")
    assert [x.row.doc_id for x in deduplicated_lines(docs).where("n_removed = 0").collect()] == [0]


@pytest.mark.parametrize("n", [12, 1200])
def test_sentences_that_begin_alike_stay(spark, n):
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    docs = spark.createDataFrame([(i, f"It was a good {word()} {word()}") for i in range(n)], "doc_id long, text string")
    assert deduplicated_lines(docs).where("n_removed > 0").count() == 0


def test_a_document_counts_once_however_many_lines_it_has(spark):
    rows = [(i, "\n".join(f"Measured at station {k} on day {i}" for k in range(12))) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert deduplicated_lines(docs).where("n_removed > 0").count() == 0
    more = docs.union(spark.createDataFrame([(9, "Measured at station 5 on day 9")], docs.schema))
    assert deduplicated_lines(more).where("n_removed > 0").count() == 9


def test_short_lines_with_number_fields(spark):
    rows = [(i, f"Page {i} of {i + 9}\nVersion {i}.0\n{'abcdefghijkl'[i]} {i}") for i in range(12)]
    got = {x.row.doc_id: x.kept_text for x in
           deduplicated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: text if i == 0 else text.split("\n")[2] for i, text in rows}


def test_empty_table(spark):
    assert deduplicated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
