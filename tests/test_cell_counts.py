"""Rows and filled positions per file, counted from cells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakewarden.operators import catalog as cat
from lakewarden.operators.catalog import cell_counts, position_counts, row_sets
from lakewarden.plans.scan import rescan, with_modified
from lakewarden.sources.listing import current_listing
from lakewarden.streaming.catalog_stream import CatalogStream

CELLS = "file_path string, row_no bigint, position int, value string"


def test_cell_counts_equal_counts_of_whole_rows(spark):
    """Blocks that end anywhere, gaps, copies, nulls and missing cells count as they do row by row."""
    made = [("a", row, at, None if row % (at + 1) == 0 else "x") for row in [*range(1, 131), 4095, 4096, 1 << 40] for at in (1, 2, 40)]
    made += made[:50] + [("b", 64, 1, None), ("b", None, 1, "x"), ("b", None, 2, None), ("b", -1, None, "x"), ("c", 0, 3, "")]
    cells = spark.createDataFrame(made, CELLS)
    found = lambda counts: {r["file_path"]: r["_cnt"] for r in counts.collect()}
    assert found(cell_counts(cells)) == found(position_counts(row_sets(cells)))
    assert found(cell_counts(cells))["b"] == {0: 3, 1: 1}


def test_cell_counts_move_less_than_a_list_per_row(spark):
    """No step collects the positions of single rows; the cells are reduced to plain numbers first."""
    plan = cell_counts(spark.createDataFrame([("a", 1, 1, "x")], CELLS))._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_set" not in plan and "bit_or" in plan


LISTING = "file_path string, file_name string, file_size_bytes bigint, modified_at timestamp_ntz, is_directory boolean, listed_at timestamp_ntz"
READS = "file_path string, attempted_at timestamp_ntz, error_message string"
FIELDS = "file_path string, position int, column_name string, column_type string, nullable boolean"


@pytest.fixture
def lake(spark, monkeypatch):
    """A made-up lake of two files, and the cells that each build of the catalog was given."""
    day, names = dt.datetime(2024, 1, 1), ("a", "b")
    path = lambda name: f"h/Files/{name}.csv"
    listing = spark.createDataFrame([(path(n), f"{n}.csv", 1, day, False, day) for n in names], LISTING)
    reads = spark.createDataFrame([(path(n), day, None) for n in names], READS)
    fields = spark.createDataFrame([(path(n), 1, "id", "int", True) for n in names], FIELDS)
    cells = spark.createDataFrame([(path(n), row, 1, None if row == 3 else "1") for n in names for row in range(1, 9)], CELLS)
    given, build = [], cat.build_catalog
    monkeypatch.setattr(cat, "build_catalog", lambda *parts, **more: given.append(parts[3]) or build(*parts, **more))
    return listing, reads, fields, cells, given


def test_a_rescan_joins_no_single_cells(spark, lake):
    """All cells of a large file would meet in one task of such a join."""
    listing, reads, fields, cells, given = lake
    full = with_modified(cat.build_catalog(current_listing(listing), reads, fields, cells), current_listing(listing))
    again = rescan(full.where("file_name = 'a.csv'"), listing, reads, fields, cells)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, full.collect()))
    assert "Join" not in given[-1]._jdf.queryExecution().optimizedPlan().toString()


def test_the_catalog_stream_keeps_first_rows_only(spark, lake, tmp_path):
    """Batches read what was kept of the cells, not the cells."""
    listing, reads, fields, cells, given = lake
    job = CatalogStream(spark, str(tmp_path), reads, fields, cells, buckets=2)
    for at, name in enumerate("ab"):
        job.process_batch(listing.where(F.col("file_name") == f"{name}.csv"), at)
    assert [(r["row_count"], len(r["sample_values"]), r["has_nulls_in_cols"]) for r in job.catalog().collect()] == [(8, 5, ["id"])] * 2
    assert [part.count() for part in given] == [5, 5]
