"""Profiles of a table that gains, changes and loses files."""
from lakewarden.plans.growing_profile import growing_profile
from lakewarden.sources.store import committed_versions, version_path


def test_a_table_without_rows_has_no_profile(spark, tmp_path):
    spark.createDataFrame([], "id long").write.parquet(str(tmp_path / "table"))
    assert growing_profile(spark, str(tmp_path / "table"), str(tmp_path / "sketches"), "t").count() == 0
