"""Row hygiene for the raw feature tables.

Feature tables may hold exact repeated rows and uids that occur with two different rows. Exact
repeats count once (NaN equals NaN and NULL equals NULL). A uid with two or more distinct rows is
*conflicting*: it cannot be trusted and is quarantined.

Feature rows are wide and repeats are rare, so rows are not compared across the whole table. A
pass over ``uid`` alone finds the uids that occur more than once; only their rows are compared in
full, and all others go on from the scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.sources.tables import KEY

# Most repeated uids (8 bytes each) that are sent to every executor; with more, the join shuffles.
BROADCAST_UIDS = 2_000_000


def split_repeated(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(single, repeated)``: rows whose uid occurs once, and the distinct rows of all other
    uids. Rows without a uid count as repeated."""
    repeats = df.groupBy(KEY).count().filter((F.col("count") > 1) & F.col(KEY).isNotNull())
    repeats = repeats.select(KEY, F.lit(True).alias("_repeated"))
    if repeats.limit(BROADCAST_UIDS + 1).count() <= BROADCAST_UIDS:
        repeats = F.broadcast(repeats)
    marked = df.join(repeats, KEY, "left").select(
        *df.columns, (F.col("_repeated").isNotNull() | F.col(KEY).isNull()).alias("_repeated")
    )
    return (
        marked.filter(~F.col("_repeated")).drop("_repeated"),
        marked.filter("_repeated").drop("_repeated").dropDuplicates(),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once."""
    single, repeated = split_repeated(df)
    return single.unionByName(repeated)


def conflicting_uids(distinct: DataFrame) -> DataFrame:
    """uids with two or more distinct rows, with the number of distinct rows."""
    return distinct.groupBy(KEY).agg(F.count(F.lit(1)).alias("distinct_rows")).filter(F.col("distinct_rows") > 1)


def clean_rows(df: DataFrame) -> DataFrame:
    """Distinct rows without the uids that have conflicting rows: one row per kept uid."""
    single, repeated = split_repeated(df)
    return single.unionByName(repeated.join(conflicting_uids(repeated).select(KEY), KEY, "left_anti"))


def quarantined_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of conflicting uids."""
    _, repeated = split_repeated(df)
    return repeated.join(conflicting_uids(repeated).select(KEY), KEY, "left_semi")


def to_long(df: DataFrame, features: list[str], value_type: str = "double", keep: list[str] | None = None) -> DataFrame:
    """Unpivot feature columns to ``(*keep, feature, value)``; NULL values are kept."""
    keep = [KEY] if keep is None else keep
    cast = df.select(*keep, *[F.col(f).cast(value_type).alias(f) for f in features])
    return cast.unpivot(keep, features, "feature", "value")
