"""Missing-value conventions of the raw feature tables.

The raw tables mark a missing value with the number -1 or -2 in any feature column, numeric or
categorical. Values below -2 are real data (negative balances, for example). SQL NULL and NaN are
treated as missing too, because Spark's ``avg`` propagates NaN and ``count`` counts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two numbers that stand for "missing" in every raw feature column.
MISSING_MARKERS = (-1, -2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the value is NULL, NaN, -1 or -2. Never NULL itself."""
    c = _col(c)
    return c.isNull() | F.isnan(c) | c.isin(*MISSING_MARKERS)


def null_if_missing(c) -> Column:
    """The value, or NULL where it is missing. Idempotent."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def is_below_markers(c) -> Column:
    """True for real values below the missing markers (NaN and NULL are not below)."""
    c = _col(c)
    return F.coalesce(c < F.lit(min(MISSING_MARKERS)), F.lit(False))
