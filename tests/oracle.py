"""Compare a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "feature_catalog",
    "train_features",
    "test_features",
    "train_labels",
    "member_predictions",
    "trial_log",
    "blend_weights",
    "repeat_predictions",
    "submissions",
)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "item"):
        return norm(v.item(), places)
    return v


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i]) for i in idx) for row in cur.fetchall()]


def compare(df, con, sql, columns=None):
    """Return a message describing the difference, or None when the multisets agree."""
    columns = columns or df.columns
    a = Counter(spark_rows(df, columns))
    b = Counter(duck_rows(con, sql, columns))
    if a == b:
        return None
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return f"rows {sum(a.values())} vs {sum(b.values())}; spark only {only_a}; sql only {only_b}"
