"""Near-duplicate documents by a chosen-path similarity join of their word shingles.

Every document has a minwise token for each of a few hash functions. A tree branches documents by
the token of one function after another until a node is small; there the documents are compared
exhaustively on their full shingle sets. Two similar sets take the same branch with a probability
that equals their similarity, so a handful of independent trees finds practically every pair.
Documents with equal sets are joined first and take part once.

A group can be larger than any node may be: pages that share a template, or near copies of one text.
Each further branching would lose some pairs, so large nodes fork: their documents also take a branch
of a second function, in as many nodes as the branching made them smaller. A pair then meets about as
often below a large node as it would in it, and the number of rows stays level. Near copies of one text
hardly ever part, so large nodes are also compared in blocks, one task each, that all hold the same few
representatives: the documents closest to what most of the node has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import packing as pk
from rankforge.llm import wordhash as wh
from rankforge.llm.components import connected_components
from rankforge.llm.vectors import written

SHINGLE = 5
#: Link documents with 100 * intersection >= SIMILARITY * union.
SIMILARITY = 85
#: Independent trees, and minwise hash functions that each takes in an order of its own.
TREES, FUNCTIONS = 10, 32
#: Documents in a node that are compared exhaustively.
NODE_DOCUMENTS = 20_000
#: Share of large nodes that fork, at most; with it, a pair that just reaches the similarity meets in
#: more nodes below, on average, than were lost in branching.
FORKS = 0.35
#: Representatives of a large node, at most.
REPRESENTATIVES = 256

_FACTORS = wh.mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SHAPES = "doc_id long, n_shingles long, key long, tokens array<int>"
_SETS = "key long, tokens binary, shingles binary"
_LINKS = "a long, b long"


def _sets(texts: pa.Array | pa.ChunkedArray, shingle: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, text after text, with offsets."""
    for first, last, data, offsets in wh.text_slices(texts):
        words, at = wh.word_hashes(wh.ascii_lower(data), offsets)
        hashes, starts = wh.window_hashes(words, at, shingle)
        text = np.searchsorted(at, starts, "right") - 1
        short = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < shingle))
        if len(short):
            hashes = np.concatenate([hashes, wh.span_hashes(wh.prefix_sums(words), at[short], at[short + 1])])
            text = np.concatenate([text, short])
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = pk.group_starts(text, hashes)
        yield first, last, hashes[new], np.searchsorted(text[new], np.arange(last - first + 1))


def _set_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each whole set."""
    total = np.append(np.uint64(0), np.cumsum(wh.mix(hashes + np.uint64(1))))
    return wh.mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _minwise(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The minwise token of each set (row) for each function (column); empty sets have 0."""
    out = np.zeros((len(offsets) - 1, FUNCTIONS), np.uint32)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        for column, factor in enumerate(_FACTORS):
            turned = ((hashes ^ (factor >> np.uint64(7))) * factor >> np.uint64(32)).astype(np.uint32)
            out[filled, column] = np.minimum.reduceat(turned, offsets[filled])
    return out


def _shapes(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, hashes, offsets in _sets(batch.column("text"), shingle):
            tokens = pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1) * FUNCTIONS, pa.int32()), pa.array(_minwise(hashes, offsets).view(np.int32).ravel()))
            columns = [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(offsets)), pa.array(_set_keys(hashes, offsets)), tokens]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "tokens"])


def _send_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Full sets as 32-bit tokens; a chance match of two tokens within a pair is one in many thousands."""
    for batch in batches:
        for _, _, hashes, offsets in _sets(batch.column("text"), shingle):
            tokens = _minwise(hashes, offsets)
            columns = [
                pa.array(_set_keys(hashes, offsets)),
                pk.byte_array(tokens.view(np.uint8).ravel(), np.arange(len(offsets)) * 4 * FUNCTIONS),
                pk.byte_array((hashes >> np.uint64(32)).astype(np.uint32).view(np.uint8), offsets * 4),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "tokens", "shingles"])


def _blocks(rows: DataFrame, sizes: DataFrame, node_documents: int) -> DataFrame:
    """Deal the documents of large nodes to blocks, with the node's representatives in each."""
    half = max(1, node_documents // 2)
    rows = rows.join(sizes.select("node", F.ceil(F.col("size") / half).cast("int").alias("blocks")), "node")
    usual = rows.select("node", F.posexplode("tokens").alias("place", "token")).groupBy("node", "place", "token").count()
    usual = usual.groupBy("node", "place").agg(F.max_by("token", F.struct("count", "token")).alias("token"))
    usual = usual.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("place", "token"))).alias("usual"))
    agreed = F.size(F.filter(F.zip_with("tokens", "usual.token", lambda a, b: a == b), lambda same: same))
    slot = F.pmod(F.xxhash64("key"), F.lit(min(REPRESENTATIVES, half))).alias("slot")
    known = rows.join(usual, "node").select("node", "blocks", slot, "key", agreed.alias("agreed"))
    chosen = known.groupBy("node", "blocks", "slot").agg(F.max_by("key", F.struct("agreed", "key")).alias("key"))
    everywhere = chosen.select("node", "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = rows.select("node", "key", F.pmod(F.xxhash64("key", "node"), F.col("blocks")).cast("int").alias("block"))
    return dealt.union(everywhere).select(F.xxhash64("node", "block").alias("node"), "key").distinct()


def chosen_nodes(shapes: DataFrame, node_documents: int = NODE_DOCUMENTS) -> DataFrame:
    """``node`` and ``key`` of the documents that meet in a small node of some tree.

    Nodes that hold the same documents in several trees are kept once. Those that are large after
    the first function, or still after the last, are also dealt to blocks.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = shapes.select("key", "tokens", tree, F.lit(shapes.count()).alias("above")).withColumn("node", F.xxhash64("tree"))
    small, done = [], 0  # parts, of which so many are written
    for depth in range(FUNCTIONS):
        # Trees share no function in their first three steps.
        chosen = F.get("tokens", (F.col("tree") + depth * 11) % FUNCTIONS)
        rows = rows.withColumn("node", F.xxhash64("node", "tree", chosen))
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("key")).alias("members"), F.first("above").alias("above"))
        sizes = sizes.where("size > 1").checkpoint()
        fits = F.col("size") <= node_documents
        distinct = sizes.where(fits).groupBy("size", "members").agg(F.min("node").alias("node"))
        small.append(rows.join(distinct.select("node"), "node").select("node", "key"))
        large = sizes.where(~fits)
        if large.isEmpty():
            break
        if depth in (0, FUNCTIONS - 1):
            small.append(_blocks(rows.join(large.select("node"), "node"), large, node_documents))
        small[done:] = [written(part, "small-nodes") for part in small[done:]]
        done = len(small)
        # A table, as checkpoints would hand on all that the planner concluded in earlier steps.
        rows = written(_fork(rows.drop("above").join(large.select("node", "size", "above"), "node")), "large-nodes")
    return reduce(DataFrame.union, small)


def _fork(rows: DataFrame) -> DataFrame:
    """The documents of large nodes, some of which go on in a second tree as well."""
    share = F.least(F.lit(FORKS), F.col("above") / F.col("size") - 1)
    forks = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)
    other = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(1 << 20)).cast("int")
    trees = F.when(forks, F.array(F.col("tree"), other)).otherwise(F.array("tree"))
    return rows.withColumn("tree", F.explode(trees)).withColumn("above", F.col("size")).drop("size")


def least_agreement(similarity: int) -> float:
    """Minwise functions on which two sets of this similarity agree, but for one pair in a million."""
    share = similarity / 100
    return FUNCTIONS * share - 5 * (FUNCTIONS * share * (1 - share)) ** 0.5


class CommonShingles:
    """How many shingles each set of a node shares with every other.

    An inverted list says which sets hold a rare shingle. Those that many sets hold, such as the text of
    a template, form a matrix, multiplied for some sets at a time."""

    def __init__(self, sets: list[np.ndarray]):
        size = np.array([len(s) for s in sets])
        shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
        held, owner = np.bincount(place, minlength=len(shingles)), np.repeat(np.arange(len(sets), dtype=np.int32), size)
        frequent = held > max(8, len(sets) // 16)
        column = np.cumsum(frequent) - 1
        self.matrix = np.zeros((len(sets), int(frequent.sum())), np.float32)
        self.matrix[owner[frequent[place]], column[place[frequent[place]]]] = 1
        rare = ~frequent[place]
        self.holders = owner[rare][np.argsort(place[rare], kind="stable")]
        self.starts = np.append(0, np.cumsum(np.where(frequent, 0, held)))
        self.lists = np.split(place, np.cumsum(size)[:-1])
        self.block, self.products = -1, self.matrix

    def of(self, i: int) -> np.ndarray:
        if i // 128 != self.block:
            self.block = i // 128
            self.products = self.matrix[128 * self.block : 128 * self.block + 128] @ self.matrix.T
        first, last = self.starts[self.lists[i]], self.starts[self.lists[i] + 1]
        lengths = last - first
        at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return self.products[i % 128].astype(np.int64) + np.bincount(self.holders[at], minlength=len(self.lists))


def link_sets(keys: np.ndarray, tokens: np.ndarray, sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links that join the sets of one node as all their similar pairs would.

    Each set is compared with all later ones that it is not joined with yet.
    """
    size = np.array([len(s) for s in sets])
    group, links, every = np.arange(len(keys)), [], None
    for i in range(len(keys) - 1):
        later = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        fit = 100 * np.minimum(size[later], size[i]) >= similarity * np.maximum(size[later], size[i])
        later = later[fit]
        later = later[(tokens[later] == tokens[i]).sum(axis=1) >= least_agreement(similarity)]
        if len(later) > 8:
            every = every or CommonShingles(sets)
            common = every.of(i)[later]
        else:
            common = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in later], int)
        for j in later[100 * common >= similarity * (size[i] + size[later] - common)]:
            if group[j] != group[i]:
                links.append((int(keys[i]), int(keys[j])))
                group[group == group[j]] = group[i]
    return links


def _link_nodes(table: pa.Table, similarity: int) -> pa.Table:
    """Compare the documents of every node in one bucket."""
    table = table.sort_by([("node", "ascending"), ("key", "ascending")])
    nodes, keys = table["node"].to_numpy(), table["key"].to_numpy()
    tokens = pk.unpack(table["tokens"], np.uint32).reshape(-1, FUNCTIONS)
    sets = [np.unique(np.frombuffer(s, np.uint32)) for s in table["shingles"].to_pylist()]
    starts = pk.group_starts(nodes)
    links = [link for a, b in zip(starts, np.append(starts[1:], len(nodes)), strict=True) for link in link_sets(keys[a:b], tokens[a:b], sets[a:b], similarity)]
    del table, tokens, sets
    pk.release_memory()
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, shingle: int = SHINGLE, node_documents: int = NODE_DOCUMENTS) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs are similar, directly or through others.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct runs of lower-cased words),
    ``component_id`` (smallest id of its group) and ``kept`` (whether it has that id). A text with
    fewer words is one run; texts without words are empty sets and linked with nothing. Rows that
    share a ``doc_id`` are grouped by their own texts; rows without one come after all others.
    Other columns are ignored. Needs ``spark.checkpoint.dir``.
    """
    texts = pk.documents(docs)
    shapes = texts.mapInArrow(lambda batches: _shapes(batches, shingle), _SHAPES).checkpoint()
    classes = shapes.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens"))
    members = chosen_nodes(classes.select("key", "tokens"), node_documents).checkpoint()
    holders = classes.select("doc_id", "key").join(members.select("key").distinct(), "key").select("doc_id").distinct()
    sets = texts.join(holders, "doc_id", "left_semi").mapInArrow(lambda batches: _send_sets(batches, shingle), _SETS).dropDuplicates(["key"])
    buckets = max(pk.bucket_count(docs), 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    met = members.join(sets, "key").withColumn("bucket", F.pmod(F.col("node"), F.lit(buckets)))
    links = met.groupBy("bucket").applyInArrow(lambda table: _link_nodes(table, similarity), _LINKS)
    joined = connected_components(links)
    firsts = classes.select(F.col("key").alias("node"), F.col("doc_id").alias("first")).join(joined, "node", "left")
    firsts = firsts.select(F.col("node").alias("key"), F.coalesce("component", "node").alias("component"), "first")
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.join(smallest, "component").select("key", "component_id")
    rows = shapes.drop("tokens").join(named, "key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    rows = rows.select("doc_id", "n_shingles", component.alias("component_id"))
    return rows.select(pk.real_id(), "n_shingles", pk.real_id("component_id"), (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
