"""Closing an academic year: its items leave the living worklists for a dossier.

The dossier keeps each item's whole listed row with the reviewers' final values, finished or
not.  One commit writes it together with the shortened lists, so every listed item is in
exactly one of the two at any time, and the lists as they were stay readable at the commit before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.periods import year_labels
from ledgerline.operators.review import finished_edits
from ledgerline.plans.store import TableStore, Write
from ledgerline.plans.worklists import sync_group_lists, with_edits
from ledgerline.profile import DEFAULT_PROFILE, Profile

DOSSIER_SCHEMA = ("group string, material_id long, period string, workflow_status string, manual_classification string, "
                  "scope string, remarks string, finished boolean, academic_year int")


def close_year(store: TableStore, year: int, chosen: DataFrame, profile: Profile = DEFAULT_PROFILE) -> bool:
    """Move the listed items of ``year`` into its dossier; False if no item is left to move.

    An item belongs to the year of the period it was listed with; without a period it stays
    listed.  Only the year's rows are joined with the ``chosen`` edits; the rest is copied.
    """
    sync_group_lists(store, profile)
    lists, master = store.read("group_lists"), store.read("master_list")
    if lists is None:
        return False
    of_year = F.coalesce(F.col("period").isin(*year_labels(year)), F.lit(False))
    leaving = lists.where(of_year)
    if leaving.isEmpty():
        return False
    finished = finished_edits(chosen, profile).select(profile.key, F.lit(True).alias("finished"))
    dossier = (with_edits(leaving, chosen, profile).join(finished, profile.key, "left")
               .withColumns({"finished": F.coalesce("finished", F.lit(False)), "academic_year": F.lit(year)}))
    store.commit({"dossiers": Write(dossier, "append", ("academic_year",)),
                  "master_list": Write(master.where(~of_year)),
                  "group_lists": Write(lists.where(~of_year), "replace", ("group",))})
    return True


def year_dossier(store: TableStore, year: int) -> DataFrame:
    """The closed items of ``year`` with their final review values."""
    schema = store.spark.createDataFrame([], DOSSIER_SCHEMA).schema
    return store.read("dossiers", schema).where(F.col("academic_year") == year).drop("academic_year")
