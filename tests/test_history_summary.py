"""The per-load SCD2 summary against brute-force counts from the snapshots."""

import os

import duckdb

from lakewarden import jobs


def test_change_summary_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r["snapshot_at"]: r for r in jobs.scd2_change_summary(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sku_snapshots AS SELECT * FROM '{folder}/sku_snapshots.parquet'")
    want = con.execute(
        """
        WITH d AS (SELECT DISTINCT * FROM sku_snapshots),
        k AS (SELECT snapshot_at, sku, ean, asin, count(*) AS n FROM d GROUP BY ALL)
        SELECT snapshot_at, count(*) FILTER (WHERE n = 1) AS source_keys, count(*) FILTER (WHERE n > 1) AS set_aside
        FROM k GROUP BY snapshot_at
        """
    ).fetchall()
    assert len(got) == len(want)
    for snapshot_at, source_keys, set_aside in want:
        r = got[snapshot_at]
        assert (r["source_keys"], r["set_aside"]) == (source_keys, set_aside)
        assert r["new_keys"] + r["changed"] + r["unchanged"] == r["source_keys"]
        assert r["expired_rows"] >= 0 and r["missing"] >= 0


def test_key_lifecycle_matches_pandas(spark, data_dir):
    from lakewarden.operators import scd2

    history = jobs.scd2_replay(spark, os.path.join(data_dir, "sf0.001"))
    pdf = history.select("sku", "ean", "asin", "is_current", "surrogate_key", "ean_qty_per_sku").toPandas()
    got = {
        (r["sku"], r["ean"], r["asin"]): (r["versions"], r["current_rows"], r["current_qty"])
        for r in scd2.key_lifecycle(history).collect()
    }
    want = {}
    for key, g in pdf.groupby(["sku", "ean", "asin"], dropna=False):
        key = tuple(None if (isinstance(k, float) and k != k) else k for k in key)
        cur = g[g["is_current"]]
        qty = None
        if len(cur):
            top = cur.sort_values("surrogate_key").iloc[-1]["ean_qty_per_sku"]
            qty = None if top != top else int(top)
        want[key] = (len(g), len(cur), qty)
    assert got == want


def test_replay_resumes_after_a_stop(spark, data_dir):
    from pyspark.sql import functions as F

    from lakewarden.functions.formatting import ts_lit
    from lakewarden.plans.history import replay
    from lakewarden.sources.tables import fresh_dir, load_table

    folder = os.path.join(data_dir, "sf0.001")
    snaps, initial = load_table(spark, folder, "sku_snapshots"), load_table(spark, folder, "sku_history")
    cols = ["surrogate_key", "sku", "ean", "asin", "ean_qty_per_sku", "valid_from", "valid_to", "is_current"]

    def rows(df):
        return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())

    once, _ = replay(fresh_dir(spark, "replay-once"), initial, snaps)
    target = fresh_dir(spark, "replay-resume")
    replay(target, initial, snaps.where(F.col("snapshot_at") < ts_lit("2024-05-01 00:00:00")))
    resumed, loads = replay(target, initial, snaps)
    assert rows(resumed) == rows(once)
    assert all(load.as_of >= "2024-04-01" for load in loads)
