"""Text counts against plain Python, and the learned rules on made-up labelled texts."""

import random
import re

from ledgerline.llm.quality import document_quality, good_documents, judged, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_counts():
    texts = [None, "", " \n\t", "a", "é# ü x\n\nq|q\n \nq|q\r\nq|q", "a b c d e f g h " * 5 + "end",
             "a " * 9, "\U0001f600 <b>&amp;</b>\x1cz\n" * 3, "one two three four five six seven eight nine\n" * 2]
    for t in texts:
        c = text_counts(t)
        assert (c[0], c[1], c[2], c[4], c[5]) == plain_counts(t), t


def made_up(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    rows, labels = [], []
    for i in range(300):
        bad = i % 4 == 0
        rows.append((i, " ".join(word() + ("###" if bad else "") for _ in range(40)), "x"))
        labels.append((i, int(not bad)))
    rows += [(900, None, "x"), (901, "short text", "x"), (None, rows[1][1], "x")]
    return (spark.createDataFrame(rows, "doc_id long, text string, n_words string"),
            spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, quality int"))


def test_learned_rules_reject_what_labels_mark(spark):
    docs, labels = made_up(spark)
    kept = {r.doc_id: r.kept for r in judged(docs, labels).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(300))
    assert not kept[900] and not kept[901] and kept[None]
    left = good_documents(docs, labels)
    assert left.columns == docs.columns and left.count() == 226


def test_no_labels_leave_the_base_check(spark):
    docs, labels = made_up(spark)
    assert judged(docs, labels.limit(0)).where("kept = base_failed").count() == 0
    assert judged(docs.limit(0), labels).count() == 0


def test_rules_agree_with_labels_not_used_for_them(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = got.where("NOT base_failed").groupBy("quality", "kept").count().collect()
    n = {(r.quality, r.kept): r["count"] for r in rows}
    assert n.get((1, False), 0) <= 0.01 * n[1, True]
    assert n.get((0, True), 0) <= 0.1 * n[0, False]
