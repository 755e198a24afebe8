"""Toxicity scores on held-out labels and on odd rows."""

from pyspark.sql import functions as F

from ledgerline.llm.toxicity import scored, toxic_documents


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = toxic_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in rows.where("held_out").groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.02 * n[0, 0]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "text", "x"), (2, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    got = scored(docs, labels).collect()
    assert len(got) == 4 and all(0 <= r.score < 0.3 and r.predicted == 0 and r.held_out is not None for r in got)
    assert scored(docs.limit(0), labels).where(F.lit(True)).count() == 0
