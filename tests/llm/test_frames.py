"""Stored intermediate tables."""

from pyspark.sql import functions as F

from ledgerline.llm.frames import stored


def test_tables_longer_than_estimated_are_not_broadcast(spark):
    arrays = stored(spark.range(4).selectExpr("id", "sequence(1L, 100000L) AS numbers"), "arrays")
    rows = arrays.select("id", F.explode("numbers").alias("number"))
    pairs = rows.join(rows.selectExpr("id AS other", "number"), "number").where("id < other")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    largest = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4m")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "5m")
    try:
        assert stored(pairs, "pairs").count() == 600_000
        assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "4m"
        assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.set("spark.sql.maxBroadcastTableSize", largest)
