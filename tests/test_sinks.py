"""Writers keep earlier output, and job state belongs to one input folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from widgetlens.session import work_dir
from widgetlens.sources.sinks import write_csv, write_report
from widgetlens.sources.stored import read_partitions, replace_partitions


def test_each_csv_run_gets_its_own_folder(spark, scratch):
    df = spark.createDataFrame([("a, with comma", 1, 0.1), ("", 2, None), (None, 3, float("nan"))],
                               "name string, n int, x double")
    first = write_csv(df, scratch)
    second = write_csv(df.where(F.col("n") > 1), scratch)
    assert first != second
    assert sorted(os.listdir(scratch)) == sorted([os.path.basename(first), os.path.basename(second)])
    back = spark.read.schema(df.schema).option("header", True).csv(first)
    assert back.count() == 3 and back.where(F.col("name") == "a, with comma").count() == 1
    assert spark.read.option("header", True).csv(second).count() == 2


def test_report_tables_share_one_run_folder(spark, scratch):
    df = spark.createDataFrame([(1,)], "n int")
    paths = write_report({"a": df, "b": df}, scratch)
    assert os.path.dirname(paths["a"]) == os.path.dirname(paths["b"])
    write_report({"a": df}, scratch)
    assert len(os.listdir(scratch)) == 2


def test_a_rerun_replaces_only_its_partitions(spark, scratch):
    rows = lambda *values: spark.createDataFrame(values, "k int, v double, day string").withColumn("day", F.to_date("day"))
    seen = lambda: sorted((r.k, r.v, str(r.day)) for r in read_partitions(spark, scratch).collect())
    assert read_partitions(spark, scratch) is None
    replace_partitions(rows((1, 1.0, "2024-04-01"), (2, 1.0, "2024-04-01"), (9, 9.0, "2024-03-01")), scratch, "day")
    before = read_partitions(spark, scratch)
    assert replace_partitions(rows((1, 2.0, "2024-04-01"), (3, 3.0, "2024-05-01")), scratch, "day") == ["day=2024-04-01", "day=2024-05-01"]
    assert seen() == [(1, 2.0, "2024-04-01"), (3, 3.0, "2024-05-01"), (9, 9.0, "2024-03-01")]
    assert before.count() == 3  # a reader that began earlier keeps its files
    assert read_partitions(spark, scratch, {"day=2024-05-01"}).count() == 1
    replace_partitions(rows((0, 0.0, "2024-01-01")).limit(0), scratch, "day", also=["2024-05-01"])
    assert seen() == [(1, 2.0, "2024-04-01"), (9, 9.0, "2024-03-01")]
    # A run that stopped before its list was complete changes nothing.
    os.makedirs(os.path.join(scratch, "lists", "00000004"))
    assert len(seen()) == 2
    replace_partitions(rows((9, 8.0, "2024-03-01")), scratch, "day")
    assert seen() == [(1, 2.0, "2024-04-01"), (9, 8.0, "2024-03-01")]


def test_state_folders_are_keyed_by_source(spark):
    a = work_dir(spark, "state", "/data/one")
    assert a == work_dir(spark, "state", "/data/one/")
    assert a != work_dir(spark, "state", "/data/two")
    assert os.path.dirname(a) == work_dir(spark, "state")
