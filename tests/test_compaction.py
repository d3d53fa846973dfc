"""Compaction of table folders that the tests write."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakewarden.plans import compaction
from lakewarden.plans.compaction import compact_tables
from lakewarden.sources import store


@pytest.fixture
def lake(tmp_path):
    def write(name, **columns):
        path = tmp_path / "tables" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)

    for k in range(6):
        write(f"sales/month=0{k % 2 + 1}/{k}.parquet", id=pa.array([k, k, None]), Id=pa.array(["x", "y", "z"]))
    write("sales/month=02/late.parquet", _folder=pa.array([1.5]), at=pa.array([datetime(2024, 1, 1)]))
    write("sales/plain folder/n+1.parquet", id=pa.array([], pa.int64()))
    write("broken/a.parquet", v=pa.array([1]))
    (tmp_path / "tables/broken/b.parquet").write_bytes(b"PAR1 no file")
    (tmp_path / "tables/sales/README").write_text("keep me")
    return tmp_path


def contents(root):
    """Per folder: the number of rows of each kind, and the columns of each file."""
    rows, columns = {}, {}
    for path in sorted(root.rglob("*.parquet")):
        table, folder = pq.ParquetFile(path).read(), str(path.parent.relative_to(root))
        filled = [{name: value for name, value in row.items() if value is not None} for row in table.to_pylist()]
        rows.setdefault(folder, Counter()).update(repr(sorted(row.items())) for row in filled)
        columns.setdefault(folder, []).append(sorted((f.name, str(f.type)) for f in table.schema))
    return rows, columns


def files_of(root):
    return {str(path.relative_to(root)): path.read_bytes() for path in root.rglob("*") if path.is_file() and path.suffix != ".crc"}


def test_folders_keep_their_rows_in_fewer_files(spark, lake):
    sales, before = lake / "tables/sales", files_of(lake / "tables/broken")
    rows, _ = contents(sales)
    got = {r["folder"]: tuple(r)[2:] for r in compact_tables(spark, str(lake)).collect()}
    assert got == {"tables/sales/month=01": (3, 1, 9), "tables/sales/month=02": (4, 1, 10), "tables/sales/plain folder": (1, 1, 0)}
    after, columns = contents(sales)
    assert after == rows
    merged = [("Id", "string"), ("_folder", "double"), ("at", "timestamp[us]"), ("id", "int64")]
    assert all(found == [merged] for found in columns.values())
    assert (sales / "README").read_text() == "keep me"
    assert files_of(lake / "tables/broken") == before
    assert [r["table_name"] for r in spark.table("compaction_errors").collect()] == ["broken"]
    assert sum(len(c) for c in contents(lake / "_replaced")[1].values()) == 8

    held = files_of(lake)
    assert {r["folder"]: r["files_before"] for r in compact_tables(spark, str(lake)).collect()} == dict.fromkeys(got, 1)
    assert files_of(lake) == held


def test_large_folders_keep_several_files(spark, lake):
    got = {r["folder"]: r for r in compact_tables(spark, str(lake), target_bytes=1000).collect()}
    assert 1 < got["tables/sales/month=02"]["files_after"] <= 4 and got["tables/sales/month=02"]["row_count"] == 10


def test_a_stop_before_or_between_the_moves_loses_nothing(spark, lake, monkeypatch):
    rows, _ = contents(lake / "tables/sales")
    move = store.move

    def stop_at(place):
        def run(spark, source, target):
            if place in target:
                raise KeyboardInterrupt
            move(spark, source, target)

        monkeypatch.setattr(compaction.store, "move", run)
        with pytest.raises(KeyboardInterrupt):
            compact_tables(spark, str(lake))
        monkeypatch.setattr(compaction.store, "move", move)

    stop_at("/_replaced/")
    assert contents(lake / "tables/sales")[0] == rows
    # What that run left is not a table: it must not come back when the owner takes the table away.
    (lake / "tables/sales").rename(lake / "sales elsewhere")
    assert compact_tables(spark, str(lake)).count() == 0 and not (lake / "tables/sales").exists()
    (lake / "sales elsewhere").rename(lake / "tables/sales")

    stop_at("/tables/sales")
    assert not (lake / "tables/sales").exists()
    got = compact_tables(spark, str(lake)).collect()
    assert contents(lake / "tables/sales")[0] == rows and {r["files_after"] for r in got} == {1}
