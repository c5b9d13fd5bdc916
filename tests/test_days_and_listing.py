"""Day slices at their boundaries, run dates, dated names and literal listings."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dayport.functions.days import day_slice, dated_name, previous_day, resolve_run_date
from dayport.sources.files import list_files

T = dt.datetime
SAME = object()
# Made-up boundary rows: (id, created_at, updated_at), SAME meaning equal.
ROWS = [
    (1, T(2024, 1, 14, 23, 59, 59, 999999), SAME),
    (2, T(2024, 1, 15), SAME),
    (3, T(2024, 1, 15, 23, 59, 59, 999999), SAME),
    (4, T(2024, 1, 16), SAME),
    (5, T(2024, 1, 1, 8), T(2024, 1, 15, 12)),
    (6, T(2024, 1, 15, 9), T(2024, 1, 16, 9)),
    (7, T(2024, 1, 15, 10), None),
    (8, None, None),
    (9, T(2024, 2, 29, 12), SAME),
    (10, T(2023, 12, 31, 12), SAME),
]


@pytest.fixture(scope="module")
def boundary(spark):
    rows = [(i, c, c if u is SAME else u) for i, c, u in ROWS]
    return spark.createDataFrame(rows, "id int, created_at timestamp_ntz, updated_at timestamp_ntz")


@pytest.mark.parametrize(
    "run_date,by_updated,by_created",
    [
        ("2024-01-16", [2, 3, 5], [2, 3, 6, 7]),
        ("2024-03-01", [9], [9]),
        ("2024-01-01", [10], [10]),
        ("2024-06-01", [], []),
    ],
)
def test_day_boundaries(boundary, run_date, by_updated, by_created):
    day = previous_day(run_date)
    assert sorted(r.id for r in day_slice(boundary, "updated_at", day).collect()) == by_updated
    assert sorted(r.id for r in day_slice(boundary, "created_at", day).collect()) == by_created


def test_run_dates_and_names():
    assert previous_day("2024-03-01") == dt.date(2024, 2, 29)
    assert previous_day("2024-01-01") == dt.date(2023, 12, 31)
    assert resolve_run_date(None) == dt.datetime.now(dt.timezone.utc).date()
    assert dated_name("exported_data_{day}.parquet", dt.date(2024, 2, 29)) == "exported_data_2024-02-29.parquet"


def test_slice_filter_reaches_the_scan(spark, tmp_path, boundary):
    path = str(tmp_path / "b.parquet")
    boundary.write.parquet(path)
    plan = day_slice(spark.read.parquet(path), "updated_at", "2024-01-15")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at," in plan


def test_listing_is_literal_and_skips_markers(spark, tmp_path):
    # Made-up file tree: a nested file, a literal star, a success marker and
    # a zero-byte file.
    root = tmp_path / "tree"
    for name, data in {
        "k1.csv": b"a\n", "k_sub/n.csv": b"b\n", "other.csv": b"c\n", "*000.csv": b"d\n",
        "_SUCCESS": b"", "k0.csv": b"", "_manifest.csv": b"m\n", ".hidden.crc": b"x",
    }.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    listing = {os.path.relpath(r.path[len("file:"):], root) for r in list_files(spark, str(root)).collect()}
    assert {p for p in listing if p.startswith("k")} == {"k0.csv", "k1.csv", "k_sub/n.csv"}
    assert "*000.csv" in listing and "_manifest.csv" in listing
    assert "_SUCCESS" not in listing and ".hidden.crc" not in listing
    assert list_files(spark, str(root), prefix="k_s").count() == 1
    star = list_files(spark, str(root), prefix="*000").collect()
    assert [os.path.basename(r.path) for r in star] == ["*000.csv"]
    assert list_files(spark, str(root / "none")).count() == 0


def test_command_line_runs_a_job(spark, tables, tmp_path, duck):
    from dayport.__main__ import run

    n = run(spark, ["daily_parquet_export", "--tables", tables, "--param", "run_date=2024-04-11",
                    "--output", str(tmp_path / "rows")])
    expected = duck.execute(
        "SELECT count(*) FROM bookings WHERE updated_at >= TIMESTAMP '2024-04-10' AND updated_at < TIMESTAMP '2024-04-11'"
    ).fetchone()[0]
    assert n == expected
    assert run(spark, ["list_export_files", "--tables", tables, "--param", "prefix=lakeside-exports/"]) > 0
    with pytest.raises(SystemExit):
        run(spark, ["daily_parquet_export", "--tables", tables, "--param", "run_date"])


def test_deletes_are_limited_to_own_staging_and_run_folders(spark, tmp_path):
    from dayport import fs

    keep = tmp_path / "user-data"
    keep.mkdir()
    (keep / "f.txt").write_text("x")
    for delete in (fs.delete_own_staging, fs.delete_own_replaced, fs.delete_own_run_dir):
        with pytest.raises(ValueError):
            delete(spark, str(keep))
    assert (keep / "f.txt").exists()


def test_publish_swaps_and_keeps_the_old_version_aside(spark, tmp_path):
    from dayport import fs

    dest = tmp_path / "day"
    dest.mkdir()
    (dest / "old.txt").write_text("old")
    staged = fs.staging_sibling(str(dest))
    os.makedirs(staged)
    with open(os.path.join(staged, "new.txt"), "w") as f:
        f.write("new")
    aside = fs.publish(spark, staged, str(dest))
    assert sorted(os.listdir(dest)) == ["new.txt"]
    assert aside is not None and sorted(os.listdir(aside)) == ["old.txt"]
    assert os.path.basename(aside).startswith(".day.replaced-")
