"""The corpus pipeline from small made-up documents to packed sequences."""

import random

import corpus_pipeline

LABELS = "doc_id long, quality int, toxic int"


def word(r):
    return "".join(r.choices("abcdefghij", k=r.randint(3, 8)))


def text(r, words=60):
    return " ".join(word(r) for _ in range(words))


def written(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, kept_text int").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_all_stages(spark, scratch):
    r = random.Random(1)
    passage, own = text(r, 60), {i: text(r) for i in range(1, 31)}
    texts = {i: f"{t}\nAll rights reserved by us" for i, t in own.items()}
    texts[40] = texts[1]
    texts[41] = f"{text(r, 30)}. {passage}. {text(r, 30)}"
    texts[42] = f"{text(r, 30)}. {passage}. {text(r, 30)}"
    texts[43] = "too short"
    texts[44], texts[45] = None, ""
    rows = [(i, t, "en", "s", 0, "x", 1) for i, t in texts.items()]
    packed = corpus_pipeline.run(spark, written(spark, scratch, rows, [(1, 1, 0), (2, 0, 0), (99, None, None)])).collect()
    kept = {i: t for p in packed for i, t in zip(p.doc_ids, p.texts)}
    assert set(kept) == {*range(1, 31), 41, 42}
    assert [i for i, t in kept.items() if "All rights reserved" in t] == [1]
    assert all(own[i] in kept[i] for i in own)
    assert passage in kept[41] and " ".join(passage.split()[10:40]) not in kept[42]
    assert all(sum(len(t.split()) for t in p.texts) == p.n_words <= 2048 for p in packed)


def test_stages_keep_the_columns_of_documents(spark, scratch):
    r = random.Random(2)
    folder = written(spark, scratch, [(i, text(r), None, None, None, None, None) for i in range(5)], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.count() == 5, name


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, written(spark, scratch, [], [])).count() == 0
