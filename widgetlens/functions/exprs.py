"""Column expressions with the package's numeric and text rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names of the widget tracker.
LOAD = "widget_display"
BRAND_DISPLAY = "widget_brand_display"
PRODUCT_DISPLAY = "widget_product_display"
BRAND_CLICK = "widget_brand_click"
PRODUCT_CLICK = "widget_product_click"
CLICKS = (BRAND_CLICK, PRODUCT_CLICK)
CROSS_SELL = "cross-sell"

# The five attribution methods, in report column order.
ATTRIBUTION_METHODS = (
    "consumer_hash",
    "cookie_hash",
    "device_identifier_hash",
    "direct_email_match",
    "order_mapping_hash",
)

# Load types of the widget, in report order.
LOAD_TYPES = ("classic", "waterfall", "nurture", "contextual", "other")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when den is 0 or either side is null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def rratio(num: str | Column, den: str | Column, dp: int) -> Column:
    """A rounded ratio of sums."""
    return F.round(ratio(num, den), dp)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null for fewer than two rows or a constant column, instead of an error.
    """
    x, y = col(x).cast("double"), col(y).cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def is_cross_sell_event() -> Column:
    """A branded event whose brand differs from the publisher (null brand excluded)."""
    return F.col("brand_name").isNotNull() & (F.col("brand_name") != F.col("publisher_name"))


def fold_name(c: str | Column) -> Column:
    """Merchant-name key: white space trimmed, case folded."""
    return F.lower(F.trim(col(c)))


def fold_email(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def base_url(c: str | Column) -> Column:
    """Scheme and host of a URL, lower-cased; path, query and trailing '/' dropped."""
    trimmed = F.lower(F.trim(col(c)))
    return F.regexp_extract(trimmed, r"^([a-z][a-z0-9+.\-]*://[^/?#]+)", 1)


def url_host(c: str | Column) -> Column:
    trimmed = F.lower(F.trim(col(c)))
    return F.regexp_extract(trimmed, r"^(?:[a-z][a-z0-9+.\-]*://)?([^/?#:]+)", 1)


def json_value(c: str | Column) -> Column:
    """The ``value`` field of a ``{"value": ...}`` JSON text, null if absent."""
    return F.get_json_object(col(c), "$.value")


def money_text(c: str | Column) -> Column:
    """'$1,234.50' -> 1234.50 as decimal(18,2); unreadable text gives null."""
    cleaned = F.regexp_replace(F.trim(col(c)), r"[$,]", "")
    return cleaned.try_cast("decimal(18,2)")


def percent_text(c: str | Column) -> Column:
    """'1.23%' -> 0.0123; unreadable text gives null."""
    cleaned = F.regexp_replace(F.trim(col(c)), "%", "")
    return cleaned.try_cast("double") / F.lit(100.0)


def whole_number_text(c: str | Column) -> Column:
    """'12,345' -> 12345; text that is not then a whole number gives null."""
    cleaned = F.regexp_replace(F.trim(col(c)), ",", "")
    return F.when(cleaned.rlike(r"^[0-9]+$"), cleaned.try_cast("bigint"))


def revenue_text(c: str | Column) -> Column:
    """Billable revenue text: keep digits and dots, drop a leading dot; empty or null is 0.

    So '$1,200.50' is 1200.5, 'Rs.50' and '.50' are 50, 'USD 12.00' is 12.
    """
    kept = F.regexp_replace(F.coalesce(col(c), F.lit("")), r"[^0-9.]", "")
    kept = F.regexp_replace(kept, r"^\.", "")
    return F.coalesce(kept.try_cast("double"), F.lit(0.0))


def load_type(widget_type: str | Column = "widget_type", ml_model: str | Column = "ml_model") -> Column:
    """Classify a widget event by load type; first match wins, case-sensitive.

    feed widget (or null type) with a model that names neither waterfall nor
    contextual -> classic; model naming waterfall -> waterfall; LEAD_GEN ->
    nurture; model naming contextual -> contextual; anything else -> other.
    """
    wt = F.coalesce(col(widget_type), F.lit("FEED"))
    m = col(ml_model)
    return (
        F.when(
            (wt == "FEED") & m.isNotNull() & ~m.contains("waterfall") & ~m.contains("contextual"),
            F.lit("classic"),
        )
        .when(m.contains("waterfall"), F.lit("waterfall"))
        .when(wt == "LEAD_GEN", F.lit("nurture"))
        .when(m.contains("contextual"), F.lit("contextual"))
        .otherwise(F.lit("other"))
    )


# --- Beta distribution -------------------------------------------------------

_HALF_LN_2PI = 0.5 * math.log(2.0 * math.pi)


def ln_gamma(z: Column) -> Column:
    """ln Gamma(z) for z > 0: Stirling's series at z + 8, shifted back.

    ln G(z) = ln G(z + 8) - ln(z (z+1) ... (z+7)); at w = z + 8 >= 8 the series
    with four correction terms is accurate to about 1e-12.
    """
    w = z + F.lit(8.0)
    series = (
        (w - F.lit(0.5)) * F.log(w)
        - w
        + F.lit(_HALF_LN_2PI)
        + F.lit(1.0 / 12.0) / w
        - F.lit(1.0 / 360.0) / F.pow(w, 3)
        + F.lit(1.0 / 1260.0) / F.pow(w, 5)
        - F.lit(1.0 / 1680.0) / F.pow(w, 7)
    )
    shift = F.log(z)
    for k in range(1, 8):
        shift = shift + F.log(z + F.lit(float(k)))
    return series - shift


def ln_beta(a: Column, b: Column) -> Column:
    return ln_gamma(a) + ln_gamma(b) - ln_gamma(a + b)


def beta_pdf(x: Column, a: Column, b: Column, lnb: Column) -> Column:
    """Beta(a, b) density at x, given lnb = ln B(a, b).

    At x = 0 the density is b when a = 1 and 0 when a > 1; at x = 1 it is a when
    b = 1 and 0 when b > 1 (the boundary rule of the ranking reports).
    """
    inner = F.exp((a - F.lit(1.0)) * F.log(x) + (b - F.lit(1.0)) * F.log1p(-x) - lnb)
    at0 = F.when(a == F.lit(1.0), b).otherwise(F.lit(0.0))
    at1 = F.when(b == F.lit(1.0), a).otherwise(F.lit(0.0))
    return F.when(x <= F.lit(0.0), at0).when(x >= F.lit(1.0), at1).otherwise(inner)
