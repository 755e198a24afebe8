"""Distributed worklists never overwrite a list of the same group and date."""

import datetime as dt

from ledgerline.plans.worklists import write_distribution


def test_second_write_takes_a_new_folder(spark, scratch):
    rows = spark.createDataFrame([(1, "FAC"), (2, "no_faculty_found"), (3, "FAC")], "material_id long, group string")
    day = dt.date(2024, 9, 9)
    first = write_distribution(rows, scratch, day)
    second = write_distribution(rows.where("material_id = 1"), scratch, day)
    assert first.endswith("09_09_2024") and second.endswith("09_09_2024_1")
    assert spark.read.parquet(f"{first}/groups").count() == 3
    assert spark.read.parquet(f"{second}/groups").count() == 1
    groups = {r.group for r in spark.read.parquet(f"{first}/groups").select("group").distinct().collect()}
    assert groups == {"FAC", "no_faculty_found"}
    assert spark.read.parquet(f"{first}/all_items").count() == 3
    assert {tuple(r) for r in spark.read.parquet(f"{first}/counts").collect()} == {("FAC", 2), ("no_faculty_found", 1)}
