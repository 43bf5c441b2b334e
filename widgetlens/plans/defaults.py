"""What jobs assume where a caller names no date."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import functions as F

from widgetlens.sources.tables import read_table

VERSION_CUTOFF = dt.date(2024, 3, 1)


def dated(job):
    """Run a job of (spark, folder, as_of, ...) for the day after the merchant rollup's newest, unless a date is given."""

    @functools.wraps(job)
    def run(spark, folder, as_of=None, *args, **kwargs):
        if as_of is None:
            newest = read_table(spark, folder, "merchant_daily").agg(F.max("date")).first()[0]
            as_of = (newest or dt.date.today()) + dt.timedelta(days=1)
        return job(spark, folder, as_of, *args, **kwargs)

    return run


def after_last_event(spark, folder):
    """The day after the newest event of the folder's tables."""
    newest = read_table(spark, folder, "ad_events").agg(F.max("event_created_at")).first()[0]
    return (newest.date() if newest else dt.date.today()) + dt.timedelta(days=1)


def _event_days(spark, folder):
    """The days of the first and of the newest event."""
    days = read_table(spark, folder, "ad_events").agg(F.min("event_created_at"), F.max("event_created_at")).first()
    return [d.date() if d else dt.date.today() for d in days]


def newest_month(spark, folder) -> str:
    """The newest month (yyyy-MM) that events cover to its end, or the only one begun."""
    first, last = _event_days(spark, folder)
    before = (last + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)
    return f"{max(before, first):%Y-%m}"


def newest_year(spark, folder) -> int:
    """The newest year that events cover to its end, or the only one begun."""
    first, last = _event_days(spark, folder)
    return max((last + dt.timedelta(days=1)).year - 1, first.year)
