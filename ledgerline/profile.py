"""Column roles and value lists of the export format.

A :class:`Profile` names the key, the tracked columns and the reviewer columns, so the
operators stay generic; :data:`DEFAULT_PROFILE` describes the course-material export.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 32 upstream export headers, in export order.
EXPORT_HEADERS = (
    "Material id", "Period", "Department", "Course code", "Course name", "Url",
    "Filename", "Title", "Owner", "Filetype", "Classification", "Status",
    "ML Prediction", "Manual classification", "Last change", "Scope", "Remarks",
    "# Students", "Pages", "Pages * Students", "Picturecount", "Reliability", "Isbn",
    "Doi", "Publisher", "Year of publication", "Infringement", "Author", "Language",
    "Uploaded on", "Last seen in LMS", "Estimated cost",
)

# Allowed reviewer workflow statuses.
WORKFLOW_STATUSES = ("ToDo", "InProgress", "Done")

# Allowed manual classifications.
MANUAL_CLASSES = (
    "open access",
    "eigen materiaal - powerpoint",
    "eigen materiaal - overig",
    "lange overname",
    "eigen materiaal - titelindicatie",
)

# Text tokens that CSV exports write in place of a null cell.
CSV_NULL_TOKENS = ("-", "", "NA", "None")

# Academic period suffixes, and for each the (lo, hi) quarter numbers it spans:
# quarters 1A..3 are numbered 1..5; SEM1 is 1B, SEM2 is 2B and JAAR spans 1B to 2B.
PERIOD_SUFFIXES = ("1A", "1B", "2A", "2B", "3", "SEM1", "SEM2", "JAAR")
PERIOD_SPANS = {
    "1A": (1, 1), "1B": (2, 2), "2A": (3, 3), "2B": (4, 4), "3": (5, 4),
    "SEM1": (2, 2), "SEM2": (4, 4), "JAAR": (2, 4),
}
# Suffixes allowed as range endpoints, with their quarter number.
RANGE_ENDPOINTS = {"1A": 1, "1B": 2, "2A": 3, "2B": 4, "3": 5}

# The twelve columns of the reviewers' entry tab, interactive fields first.
ENTRY_COLUMNS = (
    "url", "workflow_status", "manual_classification", "scope", "remarks",
    "ml_prediction", "material_id", "title", "owner", "author", "department",
    "course_name",
)

# Group labels: rows whose faculty is blank, and departments absent from the mapping.
NO_FACULTY = "no_faculty_found"
UNMAPPED = "Unmapped"
ALL_ITEMS = "all_items"

# Workbook tab names.
FULL_TAB = "Complete data"
ENTRY_TAB = "Data entry"


@dataclass(frozen=True)
class Profile:
    """Roles of the export's columns; operators take one instead of hard-coded names."""

    key: str = "material_id"
    tracked: tuple[str, ...] = (
        "classification", "ml_prediction", "manual_classification", "last_change", "status",
    )
    reviewer: tuple[str, ...] = ("workflow_status", "manual_classification", "scope", "remarks")
    department: str = "department"
    group: str = "faculty"
    change_marker: str = "last_change"
    initial_status: str = "ToDo"
    statuses: tuple[str, ...] = WORKFLOW_STATUSES
    classes: tuple[str, ...] = MANUAL_CLASSES
    null_tokens: tuple[str, ...] = CSV_NULL_TOKENS
    entry_columns: tuple[str, ...] = ENTRY_COLUMNS
    # Columns the preparation step adds to an export row.
    added: tuple[str, ...] = field(default=("faculty", "retrieved_on", "workflow_status"))


DEFAULT_PROFILE = Profile()
