"""Predicting reviewers' manual classification for items not yet reviewed.

Labels are the reviewers' chosen classifications (trimmed list values) of archived items.
Features come only from each item's latest prepared export row: the upstream model's
prediction, the export's own manual class (often empty), the file type, the URL's host,
and page count and model confidence.  A Spark ML pipeline (indexers, one-hot encoding,
multinomial logistic regression) is trained on a random 80% of the labelled items and
scored on the other 20%; training and scoring are distributed like any other job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.profile import DEFAULT_PROFILE, Profile

CATEGORICAL = ("ml_prediction", "export_class", "filetype", "host")
NUMERIC = ("log_pages", "reliability")


def item_features(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One feature row per key, from its latest prepared row."""
    latest = batches.groupBy(profile.key).agg(F.max_by(F.struct(
        "ml_prediction", "manual_classification", "filetype", "url", "pages", "reliability"),
        F.col("batch_no")).alias("r"))
    na = F.lit("(none)")
    return latest.select(
        profile.key,
        F.coalesce(F.col("r.ml_prediction"), na).alias("ml_prediction"),
        F.coalesce(F.col("r.manual_classification"), na).alias("export_class"),
        F.coalesce(F.col("r.filetype"), na).alias("filetype"),
        F.coalesce(F.regexp_extract(F.col("r.url"), r"^[a-z]+://([^/]+)", 1), na).alias("host"),
        F.log1p(F.coalesce(F.col("r.pages"), F.lit(0)).cast("double")).alias("log_pages"),
        F.coalesce(F.col("r.reliability"), F.lit(0.0)).alias("reliability"),
    )


def _pipeline() -> Pipeline:
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                                outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC),
                                  outputCol="features"))
    stages.append(StringIndexer(inputCol="label_text", outputCol="label"))
    stages.append(LogisticRegression(family="multinomial", maxIter=100, regParam=0.001))
    return Pipeline(stages=stages)


@dataclass
class TrainedClassifier:
    model: PipelineModel
    accuracy: float
    majority_share: float
    held_out: int


def train(features: DataFrame, labels: DataFrame, seed: int = 7, profile: Profile = DEFAULT_PROFILE) -> TrainedClassifier | None:
    """Fit on a random 80% of labelled keys; accuracy and majority share on the rest.

    None if there is no labelled key to fit on.
    """
    data = features.join(labels.withColumnRenamed("manual_classification", "label_text"), profile.key)
    fold = F.pmod(F.xxhash64(profile.key, F.lit(seed)), F.lit(10))
    train_set, test_set = data.where(fold < 8), data.where(fold >= 8)
    if train_set.isEmpty():
        return None
    model = _pipeline().fit(train_set)
    scored = model.transform(test_set)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n")).first()
    top = test_set.groupBy("label_text").count().agg(F.max("count")).first()[0] or 0
    return TrainedClassifier(model, float(stats.acc or 0.0), top / max(stats.n, 1), int(stats.n))


def predict(trained: TrainedClassifier, features: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Predicted class and its probability for each feature row."""
    indexer = trained.model.stages[-2]
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=indexer.labels)
    scored = to_text.transform(trained.model.transform(features.withColumn("label_text", F.lit(None).cast("string"))))
    return scored.select(profile.key, "predicted_class",
                         F.array_max(vector_to_array("probability")).alias("score"))


def store_model(trained: TrainedClassifier, path: str, spark) -> None:
    """Save the fitted pipeline and, beside it, its held-out accuracy."""
    trained.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame(
        [(trained.accuracy, trained.majority_share, trained.held_out)],
        "held_out_accuracy double, majority_share double, held_out_items long",
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/metrics")
