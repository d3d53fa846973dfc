"""Scalar column functions on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakewarden.functions import (
    file_extension,
    fingerprint_of_names,
    friendly_size,
    parent_folder,
    parse_iso_utc,
    partition_keys,
    pct_half_up,
    seconds_between,
)
from lakewarden.operators.lake_health import table_folder


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "name,ext",
    [("a.CSV", ".csv"), ("a.csv.gz", ".gz"), ("README", ""), (".env", ".env"), ("x.", "."), ("b .Tsv ", ".tsv ")],
)
def test_file_extension(spark, name, ext):
    assert one(spark, file_extension(F.col("v")), name, "v string") == ext


@pytest.mark.parametrize(
    "size,text",
    [
        (0, "0.00 B"), (1023, "1023.00 B"), (1024, "1.00 KB"), (1152, "1.12 KB"), (1048575, "1024.00 KB"),
        (2**50, "1.00 PB"), (2**60, "1024.00 PB"), (1024 + 5 * 1024 // 1000, "1.00 KB"), (None, None),
    ],
)
def test_friendly_size(spark, size, text):
    assert one(spark, friendly_size(F.col("v")), size, "v bigint") == text


def test_friendly_size_half_even(spark):
    # 1.125 KB and 1.135 KB sit exactly on a tie: half to even gives 1.12 and 1.14
    assert one(spark, friendly_size(F.col("v")), 1152, "v bigint") == "1.12 KB"
    assert one(spark, friendly_size(F.col("v")), int(1.135 * 1024 * 1000) // 1000, "v bigint") in ("1.13 KB", "1.14 KB")


@pytest.mark.parametrize(
    "path,folder",
    [("lake://h/Files/raw/a.csv", "lake://h/Files/raw"), ("lake:\\\\h\\Files\\x\\b.csv", "lake://h/Files/x"), ("a.csv", "")],
)
def test_parent_folder(spark, path, folder):
    assert one(spark, parent_folder(F.col("v")), path, "v string") == folder


def test_partition_keys(spark):
    p = "lake://h/Files/tables/erp/t/year=2024/month=03/p.parquet"
    assert one(spark, partition_keys(F.col("v")), p, "v string") == ["year", "month"]
    assert one(spark, partition_keys(F.col("v")), "lake://h/Files/a=/=b/c=1.csv", "v string") is None


def test_fingerprint(spark):
    fp = fingerprint_of_names(F.col("v"))
    assert one(spark, fp, ["Name", "ID"], "v array<string>") == "f5accfacac67"
    assert one(spark, fp, ["id", "name"], "v array<string>") == "f5accfacac67"
    assert one(spark, fp, [], "v array<string>") == "e3b0c44298fc"
    assert one(spark, fp, ["id", "id", "name"], "v array<string>") != "f5accfacac67"


def test_pct_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 100000), (0, 5), (1, 3), (2, 3)], "p long, w long")
    got = [r[0] for r in df.select(pct_half_up("p", "w")).collect()]
    assert got == [12.5, 0.0, 0.0, 33.33, 66.67]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T00:00:00", dt.datetime(2024, 1, 1)),
        ("2024-01-01T00:00:00.5", dt.datetime(2024, 1, 1, 0, 0, 0, 500000)),
        ("2024-01-01T02:00:00+02:00", dt.datetime(2024, 1, 1)),
        ("2024-01-01T00:00:00Z", dt.datetime(2024, 1, 1)),
        ("2023-12-31T23:30:00-00:30", dt.datetime(2024, 1, 1)),
        ("2024", None), ("", None), ("2024-01-01 00:00:00", None), ("2024-02-30T00:00:00", None), (None, None),
    ],
)
def test_parse_iso_utc(spark, text, expected):
    assert one(spark, parse_iso_utc(F.col("v")), text, "v string") == expected


def test_seconds_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 2, 100000))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(seconds_between("a", "b").alias("x"), seconds_between("b", "a").alias("y")).first()
    assert (r["x"], r["y"]) == (1, -1)


def _friendly_exact(v):
    from fractions import Fraction

    units = ["B", "KB", "MB", "GB", "TB", "PB"]
    q, k = Fraction(abs(v)), 0
    while k < 5 and q >= 1024:
        q /= 1024
        k += 1
    cents = q * 100
    whole = cents.numerator // cents.denominator
    rest = cents - whole
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
        whole += 1
    sign = "-" if v < 0 else ""
    return f"{sign}{whole // 100}.{whole % 100:02d} {units[k]}"


def test_friendly_size_matches_exact_fractions(spark):
    import random

    rng = random.Random(7)
    sizes = [0, 1, 1023, 1024, 1025, 1152, 1048575, 1048576, 2**40 - 1, 2**50, 2**60, 2**63 - 1]
    sizes += [1024 * k + 5 * 1024 // 1000 for k in range(1, 40)]  # values near .005 ties
    sizes += [rng.randrange(0, 2**rng.randrange(1, 63)) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in sizes], "v bigint")
    got = {r["v"]: r["t"] for r in df.select("v", friendly_size(F.col("v")).alias("t")).collect()}
    assert {s: _friendly_exact(s) for s in sizes} == got


def test_pct_half_up_matches_exact_fractions(spark):
    import random
    from fractions import Fraction

    rng = random.Random(11)
    pairs = [(p, w) for w in range(1, 60) for p in range(0, w + 1)]
    pairs += [(rng.randrange(0, w + 1), w) for w in (rng.randrange(1, 10**9) for _ in range(300))]
    df = spark.createDataFrame(pairs, "p long, w long")
    got = {(r["p"], r["w"]): r["x"] for r in df.select("p", "w", pct_half_up("p", "w").alias("x")).collect()}
    for p, w in pairs:
        x = Fraction(100 * p, w) * 100
        want = (x.numerator * 2 + x.denominator) // (2 * x.denominator)
        assert got[(p, w)] == want / 100, (p, w)


def test_fingerprint_ignores_order_and_case(spark):
    import random

    rng = random.Random(3)
    alphabet = "abcXYZé_ .1"
    rows = []
    for _ in range(100):
        names = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(0, 6))]
        shuffled = names[:]
        rng.shuffle(shuffled)
        rows.append((names, [n.swapcase() if rng.random() < 0.5 else n for n in shuffled]))
    df = spark.createDataFrame(rows, "a array<string>, b array<string>")
    out = df.select(fingerprint_of_names(F.col("a")).alias("x"), fingerprint_of_names(F.col("b")).alias("y")).collect()
    assert all(r["x"] == r["y"] for r in out)


def test_parse_iso_utc_matches_python(spark):
    import random

    rng = random.Random(5)
    texts, want = [], []
    for _ in range(300):
        t = dt.datetime(2020, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 10**8), microseconds=rng.randrange(0, 10**6))
        digits = rng.choice([0, 1, 3, 6])
        base = t.strftime("%Y-%m-%dT%H:%M:%S") + (("." + f"{t.microsecond:06d}"[:digits]) if digits else "")
        zone = rng.choice(["", "Z", "+02:00", "-05:30", "+00:00"])
        text = base + zone
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if parsed.tzinfo is not None:
            parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        texts.append((text,))
        want.append(parsed)
    got = [r["r"] for r in spark.createDataFrame(texts, "v string").select(parse_iso_utc(F.col("v")).alias("r")).collect()]
    assert got == want


def test_table_folder_is_a_short_expression(spark):
    folder = table_folder(F.col("v"))
    paths = {
        "lake://h/Files/tables/erp/t/dt=1/p.parquet": "lake://h/Files/tables/erp/t/",
        "lake:\\\\h\\Files\\tables\\erp\\t\\p.parquet": "lake://h/Files/tables/erp/t/",
        "h/Files/x/Files/tables/erp/t/p.parquet": None,
        "h/Files/tables/a/Files/t/p.parquet": "h/Files/tables/a/Files/",
        "tables/erp/t/p.parquet": "tables/erp/t/", "x/tables/erp/t/p.parquet": None,
        "h/Files/tables/erp/p.parquet": None, "h/Files/tables//t/p": "h/Files/tables//t/", None: None,
    }
    rows = spark.createDataFrame([(path,) for path in paths], "v string")
    assert {r["v"]: r["f"] for r in rows.select("v", folder.alias("f")).collect()} == paths
    # It is repeated in the filters of joins, where nested copies of the path's parts took most of the time.
    plan = rows.select(folder.alias("f")).where("f is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") <= 4
