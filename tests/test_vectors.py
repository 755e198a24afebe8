"""Header normalisation and academic period ranges."""

import pytest

from ledgerline.functions.headers import HeaderCollisionError, normalize_header, normalized_names


@pytest.mark.parametrize("raw, name", [
    ("Material id", "material_id"),
    ("# Students", "count__students"),
    ("Pages * Students", "pages_x_students"),
    ("Last seen in LMS", "last_seen_in_lms"),
])
def test_header(raw, name):
    assert normalize_header(raw) == name


def test_header_collision():
    with pytest.raises(HeaderCollisionError):
        normalized_names(["Course name", "course_name"])


RANGES = [
    (1, "2023-1A", "2023-2B", {"2023-" + s for s in ("1A", "1B", "2A", "2B", "3", "SEM1", "SEM2", "JAAR")}),
    (2, "2023-1A", "2023-1A", {"2023-1A"}),
    (3, "2023-1B", "2023-1B", {"2023-1B", "2023-SEM1"}),
    (4, "2023-1B", "2023-2B", {"2023-" + s for s in ("1B", "2A", "2B", "3", "SEM1", "SEM2", "JAAR")}),
    (5, "2023-2A", "2024-1A", {"2023-2A", "2023-2B", "2023-3", "2023-SEM2", "2024-1A"}),
    (6, "2023-3", "2023-3", {"2023-3"}),
    (7, "2023-3", "2023-2B", {"2023-3"}),
    (8, "2023-2A", "2023-1B", "empty"),
    (9, "2024-1A", "2023-2B", "empty"),
    (10, "2023-SEM1", "2023-2B", "error"),
    (11, "2023-1a", "2023-2B", "error"),
    (12, " 2023-1A", "2023-2B", "error"),
    (13, "2023-2B", None, "error"),
]
