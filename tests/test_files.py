"""Committed tables: the guard against writing over an input, and tables without rows."""

from __future__ import annotations

import pytest

from mailmetrics.sources.files import write_once


def test_an_input_folder_is_refused_and_a_similar_name_is_not(spark, tmp_path):
    source = str(tmp_path / "table_2")
    spark.range(5).write.parquet(source)
    table = spark.read.parquet(source)
    with pytest.raises(ValueError):
        write_once(table, source)
    assert write_once(table, str(tmp_path / "table")).count() == 5


def test_a_partitioned_table_without_rows_reads_back(spark, tmp_path):
    rows = spark.range(5).selectExpr("id", "id % 2 part", "'x' name").limit(0)
    for _ in range(2):
        got = write_once(rows, str(tmp_path / "none"), partition_by=["part"])
        assert got.columns == ["id", "part", "name"] and got.count() == 0
