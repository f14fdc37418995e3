"""Document fingerprints from closed syncmers, in DataFrame operations alone.

A run of ``k`` words is an anchor if its smallest word hash stands at either edge. That depends on
the run alone, so a passage has the same anchors wherever it occurs: they serve for matching
positions between documents. All anchors of a document with their positions are its fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.llm import packing as pk

#: Words in an anchor.
WORDS = 5
#: Document ids that one task puts in order.
IDS_PER_PART = 20_000

_SPACES = " \t\n\x0b\x0c\r"


def _word_hashes(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(F.transform(words, lambda w: F.xxhash64(w)))


def _anchor_positions(hashes: Column, k: int) -> Column:
    """Positions (from 0) of the closed syncmers; a shorter text is one anchor as a whole."""

    def closed(i: Column) -> Column:
        inner = [hashes[i + j] for j in range(1, k - 1)]
        return F.least(hashes[i], hashes[i + (k - 1)]) <= (F.least(*inner) if len(inner) > 1 else inner[0])

    runs = F.filter(F.sequence(F.lit(0), F.size(hashes) - k), closed)
    return F.when(F.size(hashes) >= k, runs).when(F.size(hashes) > 0, F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))


def _anchor_hash(hashes: Column, at: Column, k: int) -> Column:
    """Hash of the run at ``at``; words beyond a short text count as missing."""
    return F.shiftrightunsigned(F.xxhash64(*[F.get(hashes, at + j) for j in range(k)]), 32)


def with_anchors(rows: DataFrame, text: str, name: str, k: int = WORDS) -> DataFrame:
    """Add array ``name`` of (position, hash): the closed syncmers of column ``text``."""
    hashed = rows.withColumn(f"_{name}_words", _word_hashes(F.col(text)))
    hashes = F.col(f"_{name}_words")
    anchors = F.transform(_anchor_positions(hashes, k), lambda i: F.struct(i.alias("position"), _anchor_hash(hashes, i, k).alias("hash")))
    return hashed.withColumn(name, anchors).drop(f"_{name}_words")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors of two documents, from all of their distinct anchor hashes: 0 to 1."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def anchors_text(anchors: Column) -> Column:
    """Anchors as a string: eight hexadecimal digits each for position and hash."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.lower(F.hex(a["position"].cast("long") * (1 << 32) + a["hash"])), 16, "0")), "")


def fingerprints(docs: DataFrame, k: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``anchors`` (position, hash) of every whole text.

    Words are runs of anything but ASCII white space. Null and empty texts have no anchors; a text
    of fewer than ``k`` words is one. Equal texts have equal results. Other columns are ignored.
    """
    rows = with_anchors(pk.documents(docs), "text", "anchors", k)
    return rows.select(pk.real_id(), F.length("text").cast("long").alias("n_chars"), "anchors")


def following_ids(ids: DataFrame, per_part: int = IDS_PER_PART) -> DataFrame:
    """Add ``next_id`` to distinct ``doc_id``s: the next larger one, and the first after the last.

    Ids are cut into ranges of about ``per_part``, however far apart they are."""
    ranges = ids.repartitionByRange(max(1, ids.count() // per_part), "doc_id")
    # Written once: another run could cut the ranges elsewhere.
    parted = ranges.withColumn("part", F.spark_partition_id()).checkpoint()
    firsts = parted.groupBy("part").agg(F.min("doc_id").alias("first"))
    every = Window.orderBy("part")  # one row for each part
    beyond = firsts.select("part", F.coalesce(F.lead("first").over(every), F.min("first").over(every)).alias("beyond"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return parted.withColumn("inside", inside).join(beyond, "part").select("doc_id", F.coalesce("inside", "beyond").alias("next_id"), *[c for c in ids.columns if c != "doc_id"])


def edit_robustness(docs: DataFrame, k: int = WORDS) -> DataFrame:
    """How well fingerprints tell an edited copy from another document, for every document.

    The edit puts the start of the next document (by ``doc_id``) in place of the last quarter of the
    text. Returns ``doc_id``, ``n_chars``, ``edited`` (the edited text), the anchors ``own`` and
    ``changed`` of both texts, and ``near_edited`` and ``near_next``: likeness to the edited text and to the next
    document. Rows that share an id have the same next document, and where the next id has several
    rows, the one with the smallest text counts. Rows without an id are the last document.
    """
    texts = pk.documents(docs)
    ids = texts.groupBy("doc_id").agg((F.max(F.length("text")) / 4).cast("int").alias("longest"))
    follows = following_ids(ids).select(F.col("doc_id").alias("before"), F.col("next_id").alias("doc_id"), "longest")
    heads = with_anchors(texts.join(follows, "doc_id"), "text", "next_anchors", k)
    hashes = F.array_distinct("next_anchors.hash").alias("hashes")
    heads = heads.select(F.col("before").alias("doc_id"), F.struct(F.expr("left(text, longest)").alias("head"), hashes).alias("next"))
    rows = texts.join(heads.groupBy("doc_id").agg(F.min("next").alias("next")), "doc_id").withColumn("n_chars", F.length("text"))
    edited = F.expr("concat(left(text, n_chars - n_chars div 4), left(next.head, cast(n_chars div 4 as int)))")
    rows = rows.select("doc_id", "text", "n_chars", edited.alias("edited"), F.col("next.hashes").alias("next_hashes"))
    rows = with_anchors(with_anchors(rows, "text", "own", k), "edited", "changed", k)
    return rows.select(
        pk.real_id(), F.col("n_chars").cast("long").alias("n_chars"), "edited", "own", "changed",
        likeness(F.col("own.hash"), F.col("changed.hash")).alias("near_edited"), likeness(F.col("own.hash"), F.col("next_hashes")).alias("near_next"),
    )


def fingerprint_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts, with the likeness of both."""
    rows = edit_robustness(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), anchors_text(F.col("own")).alias("fingerprint"),
        anchors_text(F.col("changed")).alias("edited_fingerprint"), "near_edited", "near_next",
    )
