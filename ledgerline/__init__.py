"""ledgerline: reconcile weekly course-material exports and distribute review work, on Spark.

The library turns a drop folder of periodic exports (one row per item, keyed by
``material_id``) into prepared snapshots, detects new and changed items, maintains the
``current``, ``item_history`` and first-seen ``archive`` tables, splits the work into
per-faculty worklists and folds reviewers' returned worksheets back into a final table.

Every operator is a DataFrame transformation; folds over exports are expressed as
aggregates and windows partitioned by the item key, so they scale with the cluster.
"""

from ledgerline.profile import DEFAULT_PROFILE, Profile

__all__ = ["DEFAULT_PROFILE", "Profile"]
