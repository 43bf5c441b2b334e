"""Result writers: CSV reports and named report folders.

Writers never replace or delete earlier output. Each run writes into a new
folder, so a rerun, a retried job or two concurrent runs cannot destroy a result
someone else is reading.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame


def run_id() -> str:
    """A name for one run: UTC time to the microsecond, so that names sort by age, plus a random suffix."""
    return f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_folder(parent: str) -> str:
    """A new folder under ``parent`` for one run's output."""
    return os.path.join(parent, run_id())


def write_csv(df: DataFrame, parent: str) -> str:
    """Write a report as CSV with a header row into a new run folder under ``parent``; return that folder."""
    path = run_folder(parent)
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_report(frames: dict[str, DataFrame], parent: str) -> dict[str, str]:
    """Save several named result tables together in one new run folder, one CSV folder each."""
    folder = run_folder(parent)
    out = {}
    for name, df in frames.items():
        out[name] = os.path.join(folder, name)
        df.write.mode("errorifexists").option("header", True).csv(out[name])
    return out
