"""The weekly review round: new items listed as exports arrive, returned edits entered.

``listed`` is append-only and holds each item's whole row from the export that listed it, so an
export that arrives late moves nothing.  The lists reviewers see are made from it with their
edits: one of ``all_items`` and one per group.  They are replaced as a whole and only if
something changed, and the versions before stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerline.functions.columns import group_label, trim_blank
from ledgerline.operators.prepare import PREPARED_COLUMNS
from ledgerline.plans.store import TableStore, Write
from ledgerline.profile import DEFAULT_PROFILE, Profile

ROUND_COLUMNS = ("group", "added_to_sheet_on") + PREPARED_COLUMNS + ("edit_sheet",)


def first_arrivals(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each key's prepared row from the file with it that arrived first, by time and then path."""
    arrival = F.struct("modified_at", "source_file")
    keep = [c for c in PREPARED_COLUMNS if c != profile.key]
    first = batches.groupBy(profile.key).agg(F.min_by(F.struct("modified_at", *keep), arrival).alias("a"))
    return first.select(profile.key, "a.*").select(
        group_label("faculty").alias("group"), F.to_date("modified_at").alias("added_to_sheet_on"), *PREPARED_COLUMNS)


def _with_edits(listed: DataFrame, chosen: DataFrame, profile: Profile) -> DataFrame:
    edits = chosen.select(profile.key, "edit_sheet", *[trim_blank(c).alias(f"_e_{c}") for c in profile.reviewer])
    rows = listed.join(edits, profile.key, "left")
    return rows.select(*[F.coalesce(f"_e_{c}", c).alias(c) if c in profile.reviewer else F.col(c) for c in ROUND_COLUMNS])


def _fingerprint(rows: DataFrame) -> tuple:
    """Equal for equal rows in any order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*ROUND_COLUMNS).cast("decimal(38,0)"))).first())


def review_round(store: TableStore, batches: DataFrame, chosen: DataFrame, profile: Profile = DEFAULT_PROFILE) -> bool:
    """List the items of newly arrived batches and enter the chosen edits; False if nothing changed.

    A blank edit keeps the listed value, and edits of unlisted keys are dropped.
    """
    listed = store.read("listed")
    new = first_arrivals(batches, profile)
    if listed is not None:
        new = new.join(listed.select(profile.key), profile.key, "left_anti").select(*listed.columns)
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = _with_edits(new if listed is None else listed.unionByName(new), chosen, profile)
        before = store.read("all_items")
        if before is not None and new.isEmpty() and _fingerprint(rows) == _fingerprint(before):
            return False
        store.commit({"listed": Write(new, "append"), "all_items": Write(rows),
                      "group_lists": Write(rows, "replace", ("group",))})
        return True
    finally:
        new.unpersist()
