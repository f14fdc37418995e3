"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL fold is a group of its own).

    Spark plans ``<=>`` keys as ordinary hash keys, so this stays a hash or broadcast join.
    """
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right
    renamed = {}
    for k in keys:
        tmp = f"__r_{k}"
        r = r.withColumnRenamed(k, tmp)
        renamed[k] = tmp
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())
