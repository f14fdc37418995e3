"""Repeatable randomness from hashes.

``rand(seed)`` depends on how rows are partitioned, so a shuffle drawn with it changes when the
cluster or the file layout changes. Every random choice in rankforge is instead taken from the MD5
of the text ``'<seed>:<uid>'``: the same on every engine and under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digits of the hash used as a bucket. 4 digits give 65,536 equal buckets, so a sort within a
# bucket holds about 1/65,536 of a group.
BUCKET_HEX_DIGITS = 4


def seeded_hash(seed, key) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``. ``seed`` may be a number or a column."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key_col.cast("string")))


def hash_bucket(hash_col, digits: int = BUCKET_HEX_DIGITS) -> Column:
    """Integer from the leading hex digits of a hash: non-decreasing in the hash order."""
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.conv(F.substring(h, 1, digits), 16, 10).cast("int")


def hash_uniform(seed, key) -> Column:
    """A repeatable uniform number in [0, 1) from ``'<seed>:<key>'`` (52 bits of the MD5)."""
    h = seeded_hash(seed, key)
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))
