"""CSV exports with odd cells and two header layouts read under the declared schema."""

import datetime as dt
import os

from ledgerline.sources.csv_exports import read_csv_exports, skipped_csv_exports


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_tokens_quotes_and_header_orders(spark, scratch):
    # Made-up export files: tokens, a quoted comma and newline, a non-ASCII department,
    # and a second file whose columns come in another order.
    a = f"{scratch}/drop/export_02_09_2024.csv"
    b = f"{scratch}/drop/export_09_09_2024.csv"
    _write(a, 'Material id,Department,Title,Pages,Last change,Remarks\n'
              '1,Dépt Études,"Title, with comma",12,2024-01-31,-\n'
              '2,NA,"Line one\nline two",,2024-02-01,None\n'
              '3,,None,x,not a date,NA\n')
    _write(b, 'Title,Material id,Pages,Department\n'
              'Plain,4,7,B-X: Name\n')
    rows = {r.material_id: r for r in read_csv_exports(spark, [f"{scratch}/drop"]).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].department == "Dépt Études" and rows[1].title == "Title, with comma"
    assert rows[1].pages == 12 and rows[1].last_change == dt.date(2024, 1, 31) and rows[1].remarks is None
    assert rows[2].department is None and rows[2].title == "Line one\nline two" and rows[2].pages is None
    assert rows[3].department is None and rows[3].title is None and rows[3].pages is None
    assert rows[3].last_change is None
    assert rows[4].title == "Plain" and rows[4].pages == 7 and rows[4].department == "B-X: Name"
    assert rows[4].remarks is None and rows[4].period is None
    assert rows[4].source_file.endswith("export_09_09_2024.csv")


def test_odd_files_are_read_or_listed(spark, scratch):
    # Made-up export files: empty, without a key column, a header twice, and a very long header.
    _write(f"{scratch}/drop/empty.csv", "")
    _write(f"{scratch}/drop/keyless.csv", "Title,Pages\nx,1\n")
    _write(f"{scratch}/drop/twice.csv", "Material id,Title,Title\n5,first,second\n")
    extra = ",".join(f"Extra column {i}" for i in range(5000))
    _write(f"{scratch}/drop/long.csv", f"Material id,{extra},Title\n6{',' * 5001}last\n")
    # One file by a file: path without slashes for the host, the others by a local path.
    paths = [f"file:{scratch}/drop/long.csv"] + [f"{scratch}/drop/{n}.csv" for n in ("empty", "keyless", "twice")]
    rows = {r.material_id: r.title for r in read_csv_exports(spark, paths).collect()}
    assert rows == {5: "first", 6: "last"}
    skipped = {r.file_path.rsplit("/", 1)[-1]: r.reason for r in skipped_csv_exports(spark, paths).collect()}
    assert skipped == {"empty.csv": "empty", "keyless.csv": "no column material_id"}
    assert read_csv_exports(spark, [f"{scratch}/drop/empty.csv"]).count() == 0
