"""An empty lake: every step still runs and the summary has its total row."""

from lakewarden.operators import catalog as cat
from lakewarden.operators import reports
from lakewarden.sources.listing import current_listing

LISTING = "file_path string, file_name string, file_size_bytes bigint, modified_at timestamp_ntz, is_directory boolean, listed_at timestamp_ntz"
READS = "file_path string, attempted_at timestamp_ntz, error_message string"
FIELDS = "file_path string, position int, column_name string, column_type string, nullable boolean"
CELLS = "file_path string, row_no bigint, position int, value string"


def test_empty_lake(spark):
    listing = spark.createDataFrame([], LISTING)
    files = current_listing(listing)
    catalog = cat.build_catalog(
        files, spark.createDataFrame([], READS), spark.createDataFrame([], FIELDS), spark.createDataFrame([], CELLS)
    )
    assert catalog.count() == 0
    assert [tuple(r) for r in reports.scan_summary(catalog).collect()] == [("total", "", 0, 0, 0, 0)]
    assert reports.files_by_size(files).count() == 0
    assert reports.schema_groups(catalog).count() == 0
