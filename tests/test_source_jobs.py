"""Source jobs: validated profile load, quarantine, fallback, CSV binding by name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from segscope.operators.cleaning import MissingColumnsError
from segscope.sources.files import read_csv_by_header, write_csv


def test_csv_binds_by_header_name_and_names_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([(1, " 4 5 ", ""), (2, None, "x")], "id bigint, s string, t string")
    write_csv(df.select("t", "s", "id"), os.path.join(folder, "a"))
    back = read_csv_by_header(spark, os.path.join(folder, "a"), "id bigint, s string, t string")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [(1, " 4 5 ", ""), (2, None, "x")]
    with pytest.raises(MissingColumnsError, match="u"):
        read_csv_by_header(spark, os.path.join(folder, "a"), "id bigint, u string")


def test_csv_files_are_split_unless_fields_hold_line_breaks(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(spark.range(60_000).selectExpr("id", "concat('line', if(id % 2 = 0, ' ', '\\n'), id) AS s").coalesce(1), path)
    read = lambda **way: read_csv_by_header(spark, path, "id bigint, s string", **way)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert read().rdd.getNumPartitions() > 1 == read(line_breaks=True).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert read(line_breaks=True).where("s = concat('line\\n', id)").count() == 30_000
