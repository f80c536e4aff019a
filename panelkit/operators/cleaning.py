"""Missing-value handling for the daily panel.

Cleaning is one projection over the raw panel, so Catalyst fuses it with the
scan and with any filter or aggregate that follows; it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.schema import CATEGORY_FILLS


def numeric_columns(df: DataFrame, types=(T.DoubleType,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def clean_panel(df: DataFrame, fills: Mapping[str, str] = CATEGORY_FILLS, value: float = 0.0) -> DataFrame:
    """The clean panel: no continent becomes 'OWID', no tests_units 'no_info',
    NULL or NaN measures 0.0. Same rows, same columns, same order.
    """
    floats = set(numeric_columns(df, (T.DoubleType, T.FloatType)))
    out = []
    for c in df.columns:
        if c in fills:
            out.append(F.coalesce(F.col(c), F.lit(fills[c])).alias(c))
        elif c in floats:
            out.append(F.nanvl(F.coalesce(F.col(c), F.lit(value)), F.lit(value)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
