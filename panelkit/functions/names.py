"""Normal form of place names for matching.

Spark has no Unicode normalisation function, so the normal form is a small
Arrow-batched pandas UDF: NFC, surrounding white space removed, inner runs of
white space made one space, case folded. It runs on distinct names only.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normal_name(text: str | None) -> str | None:
    """The matching form of a name (the same rule the UDF applies)."""
    if text is None:
        return None
    t = unicodedata.normalize("NFC", text)
    t = _SPACES.sub(" ", t.strip())
    return t.casefold()


def name_key(col) -> Column:
    """Column of normal names. The UDF body uses only the standard library and
    pandas, so Python workers need nothing of this package."""

    def normalise(names):
        import re
        import unicodedata

        spaces = re.compile(r"\s+")

        def one(text):
            return spaces.sub(" ", unicodedata.normalize("NFC", text).strip()).casefold()

        return names.map(one, na_action="ignore")

    udf = F.pandas_udf(normalise, T.StringType())
    return udf(F.col(col) if isinstance(col, str) else col)
