"""Plain SQL statements of what several jobs return, for testing them against DuckDB.

Each ``operators/<job>.sql`` file continues the ``WITH`` list of ``clean_batches.sql``,
which states the export batches (file dates, export order, null tokens, validation) in
SQL over the input tables registered as views under their own names.  Jobs about finished reviews
continue ``returned_edits.sql``, which itself continues those batches.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("ledgerline.operators")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name not in ("clean_batches.sql", "returned_edits.sql"))


def expected_sql(name: str) -> str:
    """The full SQL for job ``name``: the batch prelude followed by the job's own part."""
    folder = resources.files("ledgerline.operators")
    prelude = (folder / "clean_batches.sql").read_text()
    body = (folder / f"{name}.sql").read_text()
    if body.startswith("-- continues returned_edits.sql"):
        prelude += "\n" + (folder / "returned_edits.sql").read_text()
    return prelude + "\n" + body
