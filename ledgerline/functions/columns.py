"""Small column expressions: group labels, null-safe state comparison, text rendering."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.profile import NO_FACULTY


def group_label(faculty: Column | str = "faculty") -> Column:
    """Worklist group of a faculty value: blank or null faculty goes to ``no_faculty_found``.

    ``Unmapped`` stays a group of its own. Labelling before a partitioned write also keeps
    ``""`` from reading back as null.
    """
    c = F.col(faculty) if isinstance(faculty, str) else faculty
    return F.when(c.isNull() | (c == F.lit("")), F.lit(NO_FACULTY)).otherwise(c)


def state(columns: Iterable[str]) -> Column:
    """Struct of the tracked columns; struct equality treats null fields as equal."""
    return F.struct(*[F.col(c) for c in columns])


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, with null equal to null."""
    return ~a.eqNullSafe(b)


def trimmed(c: Column | str) -> Column:
    """Text without surrounding white space of any kind: spaces, tabs and line breaks."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def trim_blank(c: Column | str) -> Column:
    """Trim surrounding white space; an empty result reads as null."""
    t = trimmed(c)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def status_class(c: Column | str) -> Column:
    """Reviewer status class: done, in_progress, todo, else unknown.

    The status is lower-cased and stripped of all white space first, so ``Done ``,
    ``done`` and ``In Progress`` are recognised; null or blank is unknown.
    """
    norm = F.regexp_replace(F.lower(F.col(c) if isinstance(c, str) else c), r"\s+", "")
    return (
        F.when(norm == "done", "done")
        .when(norm == "inprogress", "in_progress")
        .when(norm == "todo", "todo")
        .otherwise("unknown")
    )


def as_text(c: Column | str, data_type: str) -> Column:
    """Render a value as text for cell diffs.

    Integers in decimal digits, dates ``YYYY-MM-DD``, timestamps ``YYYY-MM-DD HH:MM:SS``,
    doubles in Spark's shortest round-trip form, text unchanged; null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    if data_type.startswith("timestamp"):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if data_type == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def date_in_name(name: Column, prefix: str = "export_") -> Column:
    """Date written as ``DD_MM_YYYY`` right after ``prefix`` and before a file extension.

    Null unless the whole name has that form and the date exists in the calendar.
    """
    pattern = "^" + prefix + r"(\d{2}_\d{2}_\d{4})\.[^./]+$"
    raw = F.regexp_extract(name, pattern, 1)
    return F.when(raw != "", F.try_to_date(raw, "dd_MM_yyyy"))


def date_anywhere_in_name(name: Column) -> Column:
    """First ``DD_MM_YYYY`` date found in a file name, if it is a calendar date."""
    raw = F.regexp_extract(name, r"(\d{2}_\d{2}_\d{4})", 1)
    return F.when(raw != "", F.try_to_date(raw, "dd_MM_yyyy"))


def text_sql(ref: str, data_type: str) -> str:
    """SQL rendering of :func:`as_text` for the column reference ``ref``."""
    if data_type.startswith("timestamp"):
        return f"date_format({ref}, 'yyyy-MM-dd HH:mm:ss')"
    if data_type == "date":
        return f"date_format({ref}, 'yyyy-MM-dd')"
    return f"CAST({ref} AS STRING)"
