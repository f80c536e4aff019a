"""Scalar column expressions shared by reports, features and models.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Divisions use ``try_divide``: with ANSI mode on, a plain division by zero
raises instead of giving NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of(part, whole) -> Column:
    """``part / whole * 100``; NULL when ``whole`` is 0 or either is NULL."""
    return F.try_divide(col(part), col(whole)) * F.lit(100.0)


def guarded_ratio(num, den) -> Column:
    """``num / den`` where ``den > 0``, else NULL."""
    return F.when(col(den) > 0, F.try_divide(col(num), col(den)))


def threshold_band(x, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Band a value: ``x < cuts[0]`` gets labels[0], ..., anything else the last label.

    A NULL falls through to the last label.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one label more than cut points")
    expr = None
    for cut, label in zip(cuts, labels[:-1]):
        cond = col(x) < F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def format_measure(x, places: int = 2) -> Column:
    """Text with comma thousands separators and fixed decimals, ties to even."""
    return F.format_number(col(x), places)


def date_label(date_col="date") -> Column:
    """The date as 'MM-dd' text, the year removed."""
    return F.date_format(col(date_col), "MM-dd")


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def iso_date_text(date_col="date") -> Column:
    return F.date_format(col(date_col), "yyyy-MM-dd")


def hash_uniform(*parts) -> Column:
    """A repeatable uniform number in [0, 1) from the MD5 of text parts joined by '|'.

    The first 8 hex digits of the MD5 are read as an unsigned 32-bit integer
    and divided by 2^32. The value depends only on the row's own text, never
    on partitioning or row order.
    """
    text = F.concat_ws("|", *[col(p) if not isinstance(p, (int, float)) else F.lit(str(p)) for p in parts])
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return word.cast("double") / F.lit(4294967296.0)


def safe_corr_from_moments(cov, sd_a, sd_b) -> Column:
    """Pearson correlation from a covariance and two deviations.

    NULL when either column is constant; clipped to [-1, 1] against rounding.
    """
    r = F.try_divide(cov, sd_a * sd_b)
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((sd_a > 0) & (sd_b > 0) & r.isNotNull(), clipped)
