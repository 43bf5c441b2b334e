"""Monitoring reports: status digest, merchant bands, top-n series and anomaly flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widgetlens.operators import monitoring
from widgetlens.plans.defaults import dated
from widgetlens.session import work_dir
from widgetlens.sources.sinks import write_csv
from widgetlens.sources.tables import read_table


@dated
def daily_status_digest(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return monitoring.daily_status_digest(read_table(spark, folder, "ad_spend"),
                                          read_table(spark, folder, "shop_orders"), as_of)


@dated
def merchant_change_bands(spark: SparkSession, folder: str, as_of=None, days: int = 30) -> DataFrame:
    return monitoring.merchant_change_bands(read_table(spark, folder, "merchant_daily"), as_of, days)


MERCHANT_CHANGE_BANDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM merchant_daily
           WHERE date >= DATE '2024-05-01' - INTERVAL 30 DAY AND date < DATE '2024-05-01'),
l AS (SELECT merchant, 'widget_loads' AS metric, date, CAST(widget_loads AS DOUBLE) AS value FROM d
      UNION ALL SELECT merchant, 'gmv', date, CAST(gmv AS DOUBLE) FROM d),
c AS (SELECT *, value / NULLIF(LAG(value) OVER (PARTITION BY merchant, metric ORDER BY date), 0) - 1 AS ch FROM l),
b AS (SELECT *, STDDEV_SAMP(ch) OVER (PARTITION BY merchant, metric) AS bd FROM c)
SELECT merchant, metric, date, value, ROUND(ch, 4) AS change, ROUND(bd, 4) AS band,
  ROUND(CASE WHEN ch IS NULL OR bd IS NULL THEN NULL ELSE GREATEST(0, ABS(ch) - bd) END, 4) AS excess
FROM b
"""


def top_merchants_plus_other(spark: SparkSession, folder: str, metric: str = "gmv", n: int = 5,
                             start=None, end=None) -> DataFrame:
    return monitoring.top_n_plus_other(read_table(spark, folder, "merchant_daily"), metric, start, end, n)


TOP_MERCHANTS_PLUS_OTHER_SQL = """
WITH d AS (SELECT DISTINCT * FROM merchant_daily),
t AS (SELECT merchant FROM (SELECT merchant, SUM(gmv) AS total FROM d GROUP BY 1)
      ORDER BY total DESC NULLS LAST, merchant LIMIT 5)
SELECT date, CASE WHEN merchant IN (SELECT merchant FROM t) THEN merchant ELSE 'Other' END AS merchant_group,
  CAST(SUM(gmv) AS DOUBLE) AS value
FROM d GROUP BY 1, 2
"""


def monthly_anomaly_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merchants whose monthly GMV or order count moved sharply; flags are saved as CSV."""
    flags = monitoring.monthly_anomaly_scan(read_table(spark, folder, "merchant_daily"))
    write_csv(flags, output or work_dir(spark, "monthly_anomaly_scan"))
    return flags
