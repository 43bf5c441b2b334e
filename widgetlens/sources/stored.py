"""Tables in partitions that a later run replaces.

Files are never rewritten. Each run writes a folder of its own, and then a new list of the
folders that make up the table: those of the run for the partitions that it touched, and the
earlier ones for all others. Readers follow the newest complete list, so they see each
partition once, from one run, and a run that fails half-way changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from widgetlens.sources.sinks import run_id


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


def _lists(table: str) -> str:
    return os.path.join(table, "lists")


def current_partitions(spark: SparkSession, table: str) -> dict[str, str]:
    """The run that each partition (``column=value``) comes from."""
    for name in reversed(_names(spark, _lists(table))):
        path = os.path.join(_lists(table), name)
        if "_SUCCESS" in _names(spark, path):
            return {r["partition"]: r["run"] for r in spark.read.schema("partition string, run string").json(path).collect()}
    return {}


def replace_partitions(df: DataFrame, table: str, by: str, also: list | None = None) -> list[str]:
    """Make the rows of ``df`` the whole content of each partition that they belong to.

    Partitions listed in ``also`` are replaced even if ``df`` has no rows for them, which
    empties them. Returns the partitions that changed. Of two runs at the same time one fails,
    and can be repeated.
    """
    spark, run = df.sparkSession, run_id()
    folder = os.path.join(table, "data", f"run={run}")
    df.write.mode("errorifexists").partitionBy(by).parquet(folder)
    written = [n for n in _names(spark, folder) if n.startswith(f"{by}=")]
    emptied = {f"{by}={value}" for value in also or ()} - set(written)
    listed = {p: r for p, r in current_partitions(spark, table).items() if p not in emptied} | dict.fromkeys(written, run)
    number = len(_names(spark, _lists(table))) + 1
    spark.createDataFrame(sorted(listed.items()), "partition string, run string").coalesce(1).write.mode("errorifexists").json(
        os.path.join(_lists(table), f"{number:08d}"))
    return sorted({*written, *emptied})


def read_partitions(spark: SparkSession, table: str, only: set[str] | None = None) -> DataFrame | None:
    """The current rows of a table, or of some of its partitions; None where there are none."""
    data = os.path.join(table, "data")
    paths = [os.path.join(data, f"run={run}", partition) for partition, run in current_partitions(spark, table).items()
             if only is None or partition in only]
    return spark.read.option("basePath", data).parquet(*paths).drop("run") if paths else None
