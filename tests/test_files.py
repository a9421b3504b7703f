"""Tests for exposing Spark's file listing as a DataFrame."""

from spanbook.sources.files import get_listed_paths
from tests.support import assert_same_rows


def test_listing_includes_empty_files_and_decodes_paths(spark, tmp_path):
    files = [
        tmp_path / name for name in ("a+b c.xlsx", "100%25 #1?.xlsx", "sub/plain.xlsx")
    ]
    for file in files:
        file.parent.mkdir(exist_ok=True)
        file.touch()
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(tmp_path))
    )
    assert_same_rows(get_listed_paths(files_df), [(str(file),) for file in files])
