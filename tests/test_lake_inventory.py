"""A small folder of real files, all made up for the test, and what its scan gives."""

import json
import random

import pyarrow as pa
import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from lakewarden.operators.composite import composite_keys
from lakewarden.operators.redelivery import plain_value
from lakewarden.plans.inventory import lake_inventory, load_lake_files, redelivered_files


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    texts = {
        "raw/a.csv": 'id,note,seen\n1,"x\ny",2024-01-02 03:04:05\n2,,\n',
        "raw/_same.TSV": "seen\tid\tnote\n\t2\t\n2024-01-02T03:04:05Z\t1\t\"x\ny\"\n",
        "raw/gaps.csv": "a,,a\n1.50,,true\n-2,7,FALSE\n",
        "raw/one.csv": "code\nA\n\nB\n",
        "raw/none.csv": "",
        "raw/head.csv": "id,note\n",
        "day=1/list.json": '[{"b": 1, "a": null}, {"c": [1.5]}]',
        "day=1/.lines.json": '{"n": 1}\n{"n": 2}\n',
        "day=1/cut.json": '[{"b": 1}, {"b',
        "notes.txt": "hello",
        "junk.orc": "not a table",
    }
    for name, text in texts.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_text(text)
    pq.write_table(pa.table({"Id": pa.array([1, 2], pa.int32()), "id": ["x", None]}), root / "g[1].parquet")
    orc.write_table(pa.table({"n": [1.5]}), root / "n.orc")
    pq.write_table(pa.table({"n": pa.array(range(1000))}), root / "broken.parquet", compression="none", use_dictionary=False)
    with open(root / "broken.parquet", "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 200)
    return str(root)


def test_every_row_is_loaded(spark, lake):
    found = {}
    for row in load_lake_files(spark, lake).collect():
        found.setdefault(row["object_path"], []).append(json.loads(row["record"], object_pairs_hook=list))
    seen = "2024-01-02T03:04:05.000000Z"
    expected = {
        "raw/a.csv": [[("id", 1), ("note", "x\ny"), ("seen", seen)], [("id", 2), ("note", None), ("seen", None)]],
        "raw/_same.TSV": [[("seen", None), ("id", 2), ("note", None)], [("seen", seen), ("id", 1), ("note", "x\ny")]],
        "raw/gaps.csv": [[("a", 1.5), ("", None), ("a", True)], [("a", -2), ("", 7), ("a", False)]],
        "raw/one.csv": [[("code", "A")], [("code", "B")], [("code", None)]],
        "day=1/list.json": [[("a", None), ("b", 1), ("c", None)], [("a", None), ("b", None), ("c", [1.5])]],
        "day=1/.lines.json": [[("n", 1)], [("n", 2)]],
        "g[1].parquet": [[("Id", 1), ("id", "x")], [("Id", 2), ("id", None)]],
        "n.orc": [[("n", 1.5)]],
    }
    ordered = lambda files: {path: sorted(rows, key=repr) for path, rows in files.items()}
    assert ordered(found) == ordered(expected)
    errors = {row["object_path"] for row in spark.table("lake_records_errors").collect()}
    assert errors == {"day=1/cut.json", "junk.orc", "broken.parquet"}


def test_catalog_of_real_files(spark, lake):
    lake_inventory(spark, lake)
    got = {row["file_path"]: row for row in spark.table("lake_inventory").collect()}
    state = {path: (row["scan_status"], row["row_count"], row["column_types"]) for path, row in got.items()}
    assert state == {
        "raw/a.csv": ("success", 2, ["id: int", "note: string", "seen: timestamp"]),
        "raw/_same.TSV": ("success", 2, ["seen: timestamp", "id: int", "note: string"]),
        "raw/gaps.csv": ("success", 2, ["a: double", ": int", "a: boolean"]),
        "raw/one.csv": ("success", 3, ["code: string"]),
        "raw/none.csv": ("success", 0, []),
        "raw/head.csv": ("success", 0, ["id: int", "note: int"]),
        "day=1/list.json": ("success", 2, ["a: string", "b: bigint", "c: array<double>"]),
        "day=1/.lines.json": ("success", 2, ["n: bigint"]),
        "day=1/cut.json": ("read_error", None, None),
        "notes.txt": ("unsupported_format", None, None),
        "junk.orc": ("read_error", None, None),
        "broken.parquet": ("partial_error", 1000, ["n: bigint"]),
        "g[1].parquet": ("success", 2, ["Id: int", "id: string"]),
        "n.orc": ("success", 1, ["n: double"]),
    }
    assert got["raw/a.csv"]["null_pct_per_col"] == {"id": 0.0, "note": 50.0, "seen": 50.0}
    assert got["g[1].parquet"]["has_nulls_in_cols"] == ["id"]
    assert got["day=1/list.json"]["partition_columns"] == ["day"]
    assert spark.table("file_metadata").count() == len(got)


def test_same_data_in_another_order_and_format(spark, lake):
    found = [tuple(row) for row in redelivered_files(spark, lake).collect()]
    assert sorted(found) == [("raw/_same.TSV", "raw/_same.TSV", 2), ("raw/a.csv", "raw/_same.TSV", 2)]


def test_composite_keys_equal_brute_force(spark, monkeypatch):
    from itertools import combinations

    monkeypatch.setattr("lakewarden.operators.composite.FIRST_SAMPLE", 10)
    draw = random.Random(3)
    rows = list({(draw.randrange(12), draw.randrange(12), draw.choice([0.0, 1.5]), draw.choice("abc"), None if k == 5 else k) for k in range(60)})
    names = ["a", "b", "c", "d", "e"]
    unique = lambda s: len({tuple(row[i] for i in s) for row in rows}) == len(rows) and all(row[i] is not None for row in rows for i in s)
    keys = []
    for length in (1, 2, 3):
        keys += [s for s in combinations(range(5), length) if unique(s) and not any(set(k) <= set(s) for k in keys)]
    table = spark.createDataFrame(rows, "a int, b int, c double, d string, e int")
    assert sorted(r["key_columns"] for r in composite_keys(table, "t").collect()) == sorted([names[i] for i in s] for s in keys)
    assert composite_keys(table.unionByName(table), "t").count() == 0
    assert composite_keys(table.limit(0), "t").count() == 0


def test_the_search_for_keys_never_stores_the_whole_table(spark, monkeypatch):
    stored = []

    def counted(rows, name):
        stored.append(rows.count())
        return rows

    monkeypatch.setattr("lakewarden.operators.composite.materialize", counted)
    monkeypatch.setattr("lakewarden.operators.composite.FIRST_SAMPLE", 100)
    table = spark.range(6000).selectExpr("id div 3 as a", "id % 3 as b", "id % 2 as c")
    assert [r["key_columns"] for r in composite_keys(table, "t").collect()] == [["a", "b"]]
    assert stored and max(stored) < 3500


def test_numbers_compare_by_value_inside_lists_and_objects(spark):
    texts = ["1.50", "[1.50,2.00]", '{"l":1.0,"t":"1.50 \\"x\\" 2.0","n":[10,0.10]}', '"[1.50]"', "[1.50e3]", "100", "[100]"]
    frame = spark.createDataFrame([(text,) for text in texts], "json string")
    assert [r[0] for r in frame.select(plain_value(frame["json"])).collect()] == [
        "1.5", "[1.5,2]", '{"l":1,"t":"1.50 \\"x\\" 2.0","n":[10,0.1]}', '"[1.50]"', "[1.50e3]", "100", "[100]"
    ]


def test_a_broken_file_costs_no_second_scan(spark, lake, monkeypatch):
    scans, load = [], DataFrameReader.load

    def counted(reader, path=None, **options):
        scans.extend([path] * isinstance(path, list))
        return load(reader, path, **options)

    monkeypatch.setattr(DataFrameReader, "load", counted)
    assert load_lake_files(spark, lake).where("object_path = 'broken.parquet'").isEmpty()
    assert "broken.parquet" in {row["object_path"] for row in spark.table("lake_records_errors").collect()}
    # One for Parquet and one for ORC.
    assert len(scans) == 2
