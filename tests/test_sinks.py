"""Result-table writers: keyed upserts and partition overwrites replace, never append."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from retailpulse.sources.sinks import overwrite_partitions, read_if_exists

SCHEMA = "run_id string, day date, value int"


def test_partition_overwrite_replaces_only_written_days(spark):
    from datetime import date

    path = os.path.join(tempfile.mkdtemp(prefix="retailpulse-parts-"), "t")
    a = spark.createDataFrame([("a", date(2014, 1, 1), 1), ("b", date(2014, 1, 2), 2)], SCHEMA)
    overwrite_partitions(a, path, ["day"])
    b = spark.createDataFrame([("c", date(2014, 1, 2), 3)], SCHEMA)
    overwrite_partitions(b, path, ["day"])
    overwrite_partitions(b, path, ["day"])
    rows = sorted((r.run_id, r.value) for r in spark.read.parquet(path).collect())
    assert rows == [("a", 1), ("c", 3)]


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken.parquet").write_text("not parquet")
    with pytest.raises(Exception) as error:
        read_if_exists(spark, str(tmp_path / "broken.parquet")).collect()
    assert not isinstance(error.value, AnalysisException) or "PATH_NOT_FOUND" not in str(error.value)
