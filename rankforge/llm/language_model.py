"""Interpolated modified Kneser-Ney language model, counted in Spark and mapped by its workers.

The model lives in the cluster's shared folder as sorted arrays of hashes: words with their counts,
and for each length from two words up to the order of the model the runs of that length with theirs.
Tasks count their text in chunks, one task merges and writes each bucket, and scoring tasks map the
files into memory, so that a model of any size costs them only the pages they touch.

Runs of the full length count how often they occur. Shorter ones count the different words that stand
before them, which the merged longer runs tell, so each length is counted from the one above it.
"""

from __future__ import annotations

import mmap
import shutil
import sys
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import packing as pk
from rankforge.llm import wordhash as wh
from rankforge.sources.paths import work_dir

#: Stands for the end of a text, and before its first word for the start.
END = np.uint64(0x5851F42D4C957F2D)
#: Tokens counted or scored at a time.
CHUNK_TOKENS = 1_000_000

#: Words in the longest runs that the model counts.
ORDER = 3

_PACKED = "bucket int, docs binary, counts binary"
_SCORES = "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"
#: A mapped file needs no open descriptor, of which a process has few.
_MAPPING = {"trackfd": False} if sys.version_info >= (3, 13) else {}
#: Per word: different words before it, then as a context its pairs, and how many occur once, twice, more often.
_STATS = 5


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _write(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array to the shared folder; a repeated attempt replaces it as a whole."""
    store, path = _store(folder)
    store.create_dir(path)
    part = f"{path}/_{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(pa.py_buffer(np.ascontiguousarray(values)))
    store.move(part, f"{path}/{name}")


def _map(folder: str, name: str, dtype: type) -> np.ndarray:
    """Map a written array (empty if there is none); from a store that is no file system, by way of
    the task's own disk."""
    store, path = _store(folder)
    if not store.get_file_info(f"{path}/{name}").size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        with open(f"{path}/{name}", "rb") as source:
            return np.frombuffer(mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ, **_MAPPING), dtype)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.frombuffer(mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ, **_MAPPING), dtype)


def _token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, whether they are for training, all their tokens, and each text's offset."""
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> tuple[np.ndarray, ...]:
        ids, train, tokens, sizes = map(np.concatenate, zip(*held, strict=True))
        held.clear()
        return ids, train, tokens, np.append(0, np.cumsum(sizes))

    for batch in batches:
        ids, train = batch.column("doc_id").to_numpy(), batch.column("train").to_numpy(zero_copy_only=False)
        for first, last, data, offsets in wh.text_slices(batch.column("text")):
            words, at = wh.word_hashes(wh.ascii_lower(data), offsets)
            held.append((ids[first:last], train[first:last], np.insert(words, at[1:], END), np.diff(at) + 1))
            if sum(len(h[2]) for h in held) >= CHUNK_TOKENS:
                yield flush()
    if held:
        yield flush()


def _batch(packed: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(packed.values()), list(packed))


def _near_order(keys: np.ndarray) -> np.ndarray:
    """Places of 64-bit keys in order of their leading bits. The places fill the last bits, as numbers
    are sorted in half the time that sorting their places takes."""
    last = np.uint64((1 << len(keys).bit_length()) - 1)
    return (np.sort(keys & ~last | np.arange(len(keys), dtype=np.uint64)) & last).astype(np.int64)


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of 64-bit keys in ascending order, equal ones as they stand."""
    near = _near_order(keys)
    return near[np.argsort(keys[near], kind="stable")]  # quick, as hardly anything moves


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, in ascending order, and how often it occurs."""
    order = _order(keys)
    starts = pk.group_starts(keys[order])
    return order[starts], np.diff(np.append(starts, len(keys)))


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, in ascending order, and at each place its key's number there."""
    order = _order(keys)
    starts, numbers = pk.group_starts(keys[order]), np.zeros(len(keys), np.int64)
    numbers[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    return order[starts], numbers


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with their summed counts."""
    order = _order(keys)
    starts = pk.group_starts(keys[order])
    return keys[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def _pack(bucket: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """One row per bucket with its numbers compressed byte by byte: the high bytes of ids and counts hardly differ."""
    out = pk.pack(bucket, **columns)
    for name, values in columns.items():
        planes = (np.frombuffer(v, np.uint8).reshape(-1, values.itemsize).T.tobytes() for v in out[name].to_pylist())
        out[name] = pa.array(map(zstandard.ZstdCompressor(level=1).compress, planes), pa.binary())
    return out


def _unpack(column: pa.ChunkedArray, dtype: type = np.uint32, width: int = 1) -> np.ndarray:
    """All numbers of a compressed column, row after row; ``width`` of them were one value."""
    size = np.dtype(dtype).itemsize * width
    parts = [np.frombuffer(zstandard.ZstdDecompressor().decompress(v.as_py()), np.uint8).reshape(size, -1).T for v in column]
    return np.ascontiguousarray(np.concatenate(parts)).view(dtype).ravel()


@dataclass(frozen=True)
class Vocabulary:
    """Known words: in each bucket their hashes in order, and their places by falling count.

    The first words of all buckets have the lowest ids, then come the second ones, and so on. So frequent
    words have small ids, and runs of words compress well."""

    folder: str
    sizes: tuple[int, ...]
    tokens: int

    @property
    def words(self) -> int:
        return sum(self.sizes)

    @cached_property
    def _buckets(self) -> list[tuple[np.ndarray, ...]]:
        files = {"words": np.uint64, "places": np.uint32, "counts": np.int64}
        return [tuple(_map(self.folder, f"{name}-{b}", dtype) for name, dtype in files.items()) for b in range(len(self.sizes))]

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id (-1: unknown) and training count of each token."""
        first, back = _numbered(tokens)
        distinct = tokens[first]
        ids, counts = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
        cuts = np.searchsorted(pk.bucket_of(distinct, len(self.sizes)), np.arange(len(self.sizes) + 1))
        for bucket, ((words, places, seen), size, a, b) in enumerate(zip(self._buckets, self.sizes, cuts[:-1], cuts[1:], strict=True)):
            if size and a < b:
                at = np.minimum(np.searchsorted(words, distinct[a:b]), size - 1)
                hit = words[at] == distinct[a:b]
                place = places[at[hit]].astype(np.int64)
                ids[a:b][hit], counts[a:b][hit] = place * len(self.sizes) + bucket, seen[np.minimum(place, len(seen) - 1)]
        return ids[back], counts[back]


def count_words(texts: DataFrame, folder: str, buckets: int) -> Vocabulary:
    """Count the tokens of the training texts and write them as sorted arrays."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for _, train, tokens, at in _token_chunks(batches):
            more = np.unique(tokens[np.repeat(train, np.diff(at))], return_counts=True)
            words, counts = _merge(np.append(words, more[0]), np.append(counts, more[1]))
            if len(words) >= CHUNK_TOKENS:
                yield _batch(_pack(pk.bucket_of(words, buckets), docs=words, counts=counts))
                words, counts = words[:0], counts[:0]
        yield _batch(_pack(pk.bucket_of(words, buckets), docs=words, counts=counts))

    def write(table: pa.Table) -> pa.Table:
        words, counts = _merge(_unpack(table["docs"], np.uint64), _unpack(table["counts"], np.int64))
        bucket, order = table["bucket"][0].as_py(), np.argsort(-counts, kind="stable")
        places = np.zeros(len(words), np.uint32)
        places[order] = np.arange(len(words))
        _write(folder, f"words-{bucket}", words)
        _write(folder, f"places-{bucket}", places)
        _write(folder, f"counts-{bucket}", np.append(counts[order][: (counts > 1).sum()], 1))  # the last is for all others
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "words": [len(words)], "tokens": [int(counts.sum())]})

    written = texts.mapInArrow(count, _PACKED).groupBy("bucket").applyInArrow(write, "bucket int, words long, tokens long").collect()
    sizes = {r.bucket: r.words for r in written}
    return Vocabulary(folder, tuple(sizes.get(b, 0) for b in range(buckets)), sum(r.tokens for r in written))


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, from how many items occur 1 to 4 times."""
    n = [max(c, 1) for c in counts_of_counts]
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.05 * k), 0.95 * k) for k in (1, 2, 3))])


def chain(words: list[np.ndarray], start: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """Hash of each run of words (a column of ids for each place), going on from the hash ``start``."""
    for column in words:
        start = wh.mix(start + column.astype(np.uint64) + np.uint64(1))
    return start


def _home(words: list[np.ndarray], buckets: int) -> np.ndarray:
    """The bucket of each run. A context of several words keeps all its runs in one; those of a single
    word can be very many and are spread."""
    if len(words) == 1:
        return (words[0] % buckets).astype(np.int32)
    return pk.bucket_of(chain(words if len(words) == 2 else words[:-1]), buckets)


def _by_bucket(bucket: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places of its keys about in their order."""
    spare = np.uint64(32 - int(bucket.max(initial=0)).bit_length())
    order = _near_order((bucket.astype(np.uint64) << np.uint64(32) | keys.astype(np.uint64)) << spare)
    cuts = pk.group_starts(bucket[order]).tolist()
    for first, last in zip(cuts, [*cuts[1:], len(order)], strict=True):
        yield int(bucket[order[first]]), order[first:last]


@dataclass(frozen=True)
class HashTables:
    """A row of numbers for each 32-bit hash, in one sorted table per bucket.

    Most rows are the ``usual`` one, of something seen once; of those only the hashes are stored.
    Within a bucket, about one in some thousand hashes is taken twice, and one of the two is lost.
    """

    folder: str
    name: str
    usual: tuple[int, ...]
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict, compare=False, repr=False)

    def write(self, bucket: int, hashes: np.ndarray, rows: np.ndarray) -> None:
        keys = hashes.astype(np.uint32)  # the high half chose the bucket
        order = _order(keys.astype(np.uint64) << np.uint64(32))
        keys, rows = keys[order], rows[order].astype(np.uint32)
        plain = (rows == np.array(self.usual, np.uint32)).all(axis=1)
        size = np.array([len(keys) - plain.sum()], np.uint32)
        _write(self.folder, f"{self.name}-{bucket}", np.concatenate([size, keys[~plain], rows[~plain].ravel(), keys[plain]]))

    def _table(self, bucket: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if bucket not in self.tables:
            data, width = _map(self.folder, f"{self.name}-{bucket}", np.uint32), len(self.usual)
            size = int(data[0]) if len(data) else 0
            end = 1 + size * (1 + width)
            self.tables[bucket] = data[1 : 1 + size], data[1 + size : end].reshape(size, width), data[end:]
        return self.tables[bucket]

    def find(self, bucket: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash; zeros where there is none."""
        keys, out = hashes.astype(np.uint32), np.zeros((len(hashes), len(self.usual)), np.uint32)
        for number, own in _by_bucket(bucket, keys):
            often, rows, once = self._table(number)
            asked = keys[own]
            for known, values in ((once, None), (often, rows)):
                if len(known):
                    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                    hit = known[at] == asked
                    out[own[hit]] = self.usual if values is None else values[at[hit]]
        return out


@dataclass(frozen=True)
class KneserNey:
    """All that scoring needs, with the arrays in ``vocabulary.folder``."""

    vocabulary: Vocabulary
    buckets: int
    discounts: tuple[tuple[float, ...], ...]  # of single words, pairs, and so on
    pairs: int
    word_rest: float  # probability mass that unseen words share

    @property
    def order(self) -> int:
        return len(self.discounts)

    @cached_property
    def _runs(self) -> dict[int, HashTables]:
        return {n: run_tables(self.vocabulary.folder, n) for n in range(2, self.order + 1)}

    @cached_property
    def _contexts(self) -> dict[int, HashTables]:
        return {n: context_tables(self.vocabulary.folder, n) for n in range(3, self.order + 1)}

    @cached_property
    def _stats(self) -> dict[int, np.ndarray]:
        return {}

    def _stats_of(self, ids: np.ndarray) -> np.ndarray:
        """Word statistics by id; those of bucket b are for ids b, b + buckets, and so on."""
        out, known = np.zeros((len(ids), _STATS), np.uint32), np.flatnonzero(ids >= 0)
        for bucket, own in _by_bucket(ids[known] % self.buckets, ids[known]):
            if bucket not in self._stats:
                self._stats[bucket] = _map(self.vocabulary.folder, f"stats-{bucket}", np.uint32).reshape(-1, _STATS)
            rows, own = self._stats[bucket], known[own]
            own = own[ids[own] // self.buckets < len(rows)]
            out[own] = rows[ids[own] // self.buckets]
        return out

    def log_probabilities(self, words: list[np.ndarray]) -> np.ndarray:
        """log10 of the probability of each run's last word after the others.

        ``words`` has a column of ids for each place in the run, -1 standing for unknown words.
        """
        word, before = words[-1], words[-2]
        both = np.concatenate([word, before])
        first, back = _numbered(both.astype(np.uint64) << np.uint64(32))
        stats = self._stats_of(both[first])[back].astype(float)
        spread, context = stats[: len(word), 0], stats[len(word) :, 1:]
        off = np.array(self.discounts[0])[np.minimum(spread, 3).astype(int)]
        found = (np.maximum(spread - off, 0) + self.word_rest) / self.pairs if self.pairs else np.ones(len(word)) / (self.vocabulary.words + 1)
        for n in range(2, self.order + 1):
            run, take = words[-n:], np.array(self.discounts[n - 1])
            hashed, home = chain(run[:-1]), _home(run, self.buckets)
            if n > 2:
                context = self._contexts[n].find(home, hashed).astype(float)
            seen = self._runs[n].find(home, chain(run[-1:], hashed))[:, 0].astype(np.int64)
            longer = np.maximum(seen - take[np.minimum(seen, 3)], 0) + context[:, 1:] @ take[1:] * found
            found = np.where(context[:, 0] > 0, longer / np.maximum(context[:, 0], 1), found)
        return np.log10(found)


def run_tables(folder: str, n: int) -> HashTables:
    """Counts of runs of ``n`` words."""
    return HashTables(folder, f"runs{n}", (1,))


def context_tables(folder: str, n: int) -> HashTables:
    """For the first words of runs of ``n``: the sum of the runs' counts, and how many have 1, 2 and more."""
    return HashTables(folder, f"contexts{n}", (1, 1, 0, 0))


def _runs_of(ids: np.ndarray, at: np.ndarray, order: int, end: int) -> list[np.ndarray]:
    """Columns of the ``order`` words that end at each token; before a text stand only ends."""
    columns = [ids]
    for _ in range(order - 1):
        before = np.append(end, columns[0][:-1])
        before[at[:-1]] = end
        columns.insert(0, before)
    return columns


def _run_schema(n: int) -> str:
    return ", ".join(["bucket int", *(f"{_column(i, n)} binary" for i in range(n)), "counts binary", "often array<array<long>>"])


def _column(place: int, n: int) -> str:
    """Column of a run's word; packed rows are in order of ``docs``, the word before the last."""
    return "docs" if place == max(n - 2, 0) else f"word{place}"


def _packed_runs(words: list[np.ndarray], counts: np.ndarray, buckets: int, often: list[list[int]] | None) -> pa.Table:
    """Distinct runs by bucket; the first row also carries ``often``."""
    n = len(words)
    columns = {_column(i, n): w.astype(np.uint32) for i, w in enumerate(words)}
    out = _pack(_home(words, buckets), **columns, counts=counts.astype(np.uint32))
    kind = pa.list_(pa.list_(pa.int64()))
    out["often"] = pa.array([often if i == 0 else None for i in range(len(out["bucket"]))], kind)
    return pa.table(out)


def _sum_often(table: pa.Table, longer: int) -> list[list[int]]:
    """For each of the ``longer`` lengths, the longest first, how many runs have a count of 1 to 4."""
    total = np.zeros((longer, 4), int)
    for often in table["often"].to_pylist():
        if often:
            total += np.array(often)
    return total.tolist()


def _frequencies(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def train_model(texts: DataFrame, folder: str, order: int = ORDER) -> KneserNey:
    """Count the runs of up to ``order`` words (2 or more) of the rows with ``train`` and write the
    model to ``folder``."""
    if order < 2:
        raise ValueError("the model needs runs of two words at least")
    buckets = pk.bucket_count(texts)
    vocabulary = count_words(texts, folder, buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(vocabulary.look_up(np.array([END]))[0][0])
        for _, train, tokens, at in _token_chunks(batches):
            use = np.repeat(train, np.diff(at))
            words = [w[use] for w in _runs_of(vocabulary.look_up(tokens)[0], at, order, end)]
            first, counts = _distinct(chain(words))
            yield from _packed_runs([w[first] for w in words], counts, buckets, None).to_batches()

    def write_runs(n: int):
        runs, contexts = run_tables(folder, n), context_tables(folder, n)

        def write(table: pa.Table) -> pa.Table:
            words, counts = [_unpack(table[_column(i, n)]) for i in range(n)], _unpack(table["counts"])
            bucket, hashes = table["bucket"][0].as_py(), chain(words)
            by_hash = _order(hashes)
            starts = pk.group_starts(hashes[by_hash])
            first, counts = by_hash[starts], np.add.reduceat(counts[by_hash], starts, dtype=np.int64)
            words = [w[first] for w in words]
            runs.write(bucket, hashes[first], counts[:, None])
            before = chain(words[:-1])
            by_context = _order(before)
            starts, own = pk.group_starts(before[by_context]), counts[by_context]
            stats = np.stack([np.add.reduceat(v, starts, dtype=np.int64) for v in (own, own == 1, own == 2, own > 2)], axis=1)
            often = [*_sum_often(table, order - n), _frequencies(counts)]
            if n > 2:
                contexts.write(bucket, before[by_context][starts], stats)
                first, spread = _distinct(chain(words[1:]))
                return _packed_runs([w[first] for w in words[1:]], spread, buckets, often)
            last, spread = np.unique(words[1], return_counts=True)
            ids, rows = np.concatenate([last, words[0][by_context][starts]]), np.zeros((len(last) + len(starts), _STATS), np.uint32)
            rows[: len(last), 0], rows[len(last) :, 1:] = spread, stats
            out = _pack(_home([ids], buckets), docs=ids, counts=rows.view([("", np.uint32)] * _STATS).ravel())
            return pa.table({**out, "often": pa.array([often if i == 0 else None for i in range(len(out["bucket"]))], pa.list_(pa.list_(pa.int64())))})

        return write

    def write_stats(table: pa.Table) -> pa.Table:
        ids, stats = _unpack(table["docs"]), _unpack(table["counts"], width=_STATS).reshape(-1, _STATS)
        rows = (ids // buckets).astype(np.int64)
        total = np.zeros((int(rows.max()) + 1, _STATS), np.uint32)
        for column in range(_STATS):
            total[:, column] = np.bincount(rows, stats[:, column], len(total))
        bucket, spread = table["bucket"][0].as_py(), total[:, 0]
        _write(folder, f"stats-{bucket}", total)
        often = [*_sum_often(table, order - 1), _frequencies(spread)]
        return pa.table({"often": pa.array([often], pa.list_(pa.list_(pa.int64()))), "more": [int((spread > 2).sum())], "pairs": [int(spread.sum(dtype=np.int64))]})

    rows = texts.mapInArrow(count, _run_schema(order))
    for n in range(order, 1, -1):
        rows = rows.groupBy("bucket").applyInArrow(write_runs(n), _run_schema(n - 1))
    found = rows.groupBy("bucket").applyInArrow(write_stats, "often array<array<long>>, more long, pairs long").collect()  # a row per bucket
    often = np.sum([r.often for r in found] or [[[0] * 4] * order], axis=0).tolist()[::-1]
    off = [tuple(discounts(o).tolist()) for o in often]
    taken = off[0][1] * often[0][0] + off[0][2] * often[0][1] + off[0][3] * sum(r.more for r in found)
    return KneserNey(vocabulary, buckets, tuple(off), sum(r.pairs for r in found), float(taken / (vocabulary.words + 1)))


def score_texts(texts: DataFrame, model: KneserNey) -> DataFrame:
    """Token counts and log10 probabilities of each text, by the model and by smoothed word counts."""
    vocabulary = model.vocabulary

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(vocabulary.look_up(np.array([END]))[0][0])
        below = np.log10(float(vocabulary.tokens + vocabulary.words + 1))
        for ids, train, tokens, at in _token_chunks(batches):
            words, counts = vocabulary.look_up(tokens)
            scores = model.log_probabilities(_runs_of(words, at, model.order, end))
            sums = [np.add.reduceat(v, at[:-1]) for v in ((counts > 0).astype(np.int64), np.log10(counts + 1.0) - below, scores)]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids, train, np.diff(at), *sums)], ["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    return texts.mapInArrow(score, _SCORES)


def score_documents(docs: DataFrame, held_out: Column, folder: str, order: int = ORDER) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all of them.

    Words are runs of anything but ASCII white space, with A to Z lowered; each text ends with one
    more token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training
    texts have), ``train_tokens``, ``base_score`` (add-one word model) and ``score`` (log10
    probability of the text; its perplexity is ``10 ** (-score / n_tokens)``).

    Null and empty texts are one token. One row comes out for each row that goes in; other columns
    are ignored. ``folder`` is a URI that all executors reach; the model's files stay there.
    """
    train = ~F.coalesce(held_out, F.lit(False))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(pk.LAST_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), train.alias("train")
    )
    model = train_model(texts, folder, order)
    scored = score_texts(texts, model)
    return scored.select(
        pk.real_id(), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def language_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all ``documents``; those whose id has a checksum of 2 modulo 7 are held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(docs, held_out, work_dir(spark, "language-model"))
