"""Preparing export rows: CSV null tokens, faculty lookup, retrieval date, workflow status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.common import BROADCAST_ROW_LIMIT
from ledgerline.profile import CSV_NULL_TOKENS, DEFAULT_PROFILE, UNMAPPED, Profile
from ledgerline.sources.tables import EXPORT_COLUMNS, TEXT_COLUMNS


class DuplicateMappingError(ValueError):
    """The department lookup names one department twice."""


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def _token_test(c: str, tokens) -> str:
    """SQL: the cell of text column ``c`` is a null token of a ``.csv`` file."""
    return f"endswith(source_file, '.csv') AND `{c}` IN ({_sql_list(tokens)})"


def normalize_null_tokens(rows: DataFrame, tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Read CSV null tokens as null in the text columns of rows from ``.csv`` files.

    Matching is exact: case-sensitive and without trimming. Other files keep their values.
    The projection is one SQL select list, so a wide export costs one plan step.
    """
    text = set(c for c in TEXT_COLUMNS if c in rows.columns)
    exprs = [f"CASE WHEN {_token_test(c, tokens)} THEN NULL ELSE `{c}` END AS `{c}`" if c in text else f"`{c}`"
             for c in rows.columns]
    return rows.selectExpr(*exprs)


def null_token_counts(rows: DataFrame, tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Per CSV file and text column, how many cells hold a null token.

    One partial-aggregated pass sums a flag per column by file; only the small per-file
    result is unpivoted, so no row is exploded.
    """
    text = [c for c in TEXT_COLUMNS if c in rows.columns]
    sums = (
        rows.where(F.col("source_file").endswith(".csv"))
        .groupBy("source_file")
        .agg(*[F.expr(f"sum(CASE WHEN `{c}` IN ({_sql_list(tokens)}) THEN 1 ELSE 0 END)").alias(c) for c in text])
    )
    return (
        sums.unpivot("source_file", text, "column_name", "nulled_cells")
        .where(F.col("nulled_cells") > 0)
        .withColumn("nulled_cells", F.col("nulled_cells").cast("bigint"))
    )


def load_department_map(mapping: DataFrame, department: str = "department",
                        faculty: str = "faculty") -> DataFrame:
    """The department-to-faculty lookup; raises if a department appears twice."""
    dup = mapping.groupBy(department).count().where("count > 1").limit(5).collect()
    if dup:
        names = [r[department] for r in dup]
        raise DuplicateMappingError(f"department mapped more than once: {names}")
    return mapping.select(department, faculty)


def checked_lookup(mapping: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The lookup as (``_dept``, ``_faculty``), validated and broadcast when small.

    One bounded read of the department column proves the size and finds repeated
    departments on the driver; a lookup over the limit is checked with a distributed
    aggregate instead and joined without a broadcast.
    """
    head = [r[0] for r in mapping.select("department").limit(limit + 1).collect()]
    lookup = mapping.select(F.col("department").alias("_dept"), F.col("faculty").alias("_faculty"))
    if len(head) > limit:
        load_department_map(mapping)
        return lookup
    seen, dup = set(), set()
    for d in head:
        (dup if d in seen else seen).add(d)
    if dup:
        raise DuplicateMappingError(f"department mapped more than once: {sorted(set(dup))[:5]}")
    return F.broadcast(lookup)


def map_faculty(rows: DataFrame, lookup: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``faculty``: exact, case-sensitive department lookup.

    ``lookup`` comes from :func:`checked_lookup`.  A miss or a null department gives
    ``Unmapped``; a department mapped to ``""`` stays ``""``.
    """
    joined = rows.join(lookup, rows[profile.department] == lookup["_dept"], "left")
    return joined.withColumn(
        profile.group, F.coalesce(F.col("_faculty"), F.lit(UNMAPPED)),
    ).drop("_dept", "_faculty")


def department_counts(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows per distinct department value (null included), with its faculty."""
    counts = rows.groupBy("department").agg(F.count(F.lit(1)).alias("rows"))
    return map_faculty(counts, checked_lookup(mapping)).select("department", "faculty", "rows")


def add_workflow_columns(rows: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``workflow_status`` with its initial value, keeping a value already present."""
    if "workflow_status" in rows.columns:
        return rows.withColumn(
            "workflow_status", F.coalesce("workflow_status", F.lit(profile.initial_status)))
    return rows.withColumn("workflow_status", F.lit(profile.initial_status))


PREPARED_COLUMNS = ("source_file",) + EXPORT_COLUMNS + ("faculty", "retrieved_on", "workflow_status")
