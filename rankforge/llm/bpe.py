"""Byte-pair encoding and decoding of documents with a public tokenizer file.

Each word has a segment tree over the ranks of its adjacent symbol pairs. The root names the
leftmost pair of the lowest rank; a merge changes three leaves and their paths, until the root is
empty. Many words go through their trees side by side in NumPy, and a task encodes each distinct
word once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import packing as pk

TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters of text encoded at a time, and distinct words that a task remembers.
SLICE_CHARS = 1 << 20
KNOWN_WORDS = 400_000
#: Words of about one length from which it pays to merge them side by side.
FEW_WORDS = 50

_NONE = np.int64(1 << 62)
_ENCODED = "doc_id long, n_tokens long, ids binary"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabularies of this kind: itself if printable."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@dataclass
class WordBpe:
    """A lower-casing BPE vocabulary with word ends, read from a tokenizer's JSON text."""

    source: str
    known: dict[str, bytes] = field(default_factory=dict, repr=False)

    @cached_property
    def config(self) -> dict:
        return json.loads(self.source)

    @cached_property
    def specials(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self.config["added_tokens"]}

    @cached_property
    def special_pattern(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")

    @cached_property
    def word_pattern(self) -> regex.Pattern:
        split = self.config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        return regex.compile(split.replace(r"\s", r"\p{White_Space}"))

    @cached_property
    def tokens(self) -> list[str]:
        """Token text by id."""
        names = {i: t for t, i in (self.config["model"]["vocab"] | self.specials).items()}
        return [names.get(i, "") for i in range(max(names) + 1)]

    @cached_property
    def letters(self) -> np.ndarray:
        """Ids of single bytes: row 0 inside a word, row 1 at its end."""
        vocab, end = self.config["model"]["vocab"], self.config["model"]["end_of_word_suffix"]
        return np.array([[vocab[c + tail] for c in _byte_letters()] for tail in ("", end)])

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted pair keys, the rank of each, and the merged id by rank."""
        vocab, pairs = self.config["model"]["vocab"], self.config["model"]["merges"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in pairs]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        return keys[order], order, np.array([vocab[a + b] for a, b in pairs])

    def _priority(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        keys, ranks, _ = self.merges
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where(keys[found] == pair, ranks[found] * width + at, _NONE)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge every row until no pair is left; merged-away places hold -1."""
        count, width = symbols.shape
        after = np.tile(np.arange(1, width + 1), (count, 1))
        after[after >= lengths[:, None]] = width
        before = np.tile(np.arange(-1, width - 1), (count, 1))
        tree = np.full((count, 2 * width), _NONE)
        tree[:, width:-1] = self._priority(symbols[:, :-1], symbols[:, 1:], np.arange(width - 1), width)
        tree[:, width:][np.arange(width) >= lengths[:, None] - 1] = _NONE
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = at + width
            tree[rows, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.arange(count)
        while True:
            root = tree[rows, 1]
            rows, root = rows[root < _NONE], root[root < _NONE]
            if not len(rows):
                return symbols
            at = root % width
            gone = after[rows, at]
            following = after[rows, gone]
            symbols[rows, at] = self.merges[2][root // width]
            symbols[rows, gone] = -1
            after[rows, at] = following
            put(rows, gone, _NONE)
            more = following < width
            before[rows[more], following[more]] = at[more]
            value = np.full(len(rows), _NONE)
            value[more] = self._priority(symbols[rows[more], at[more]], symbols[rows[more], following[more]], at[more], width)
            put(rows, at, value)
            left = before[rows, at]
            more = left >= 0
            own, left = rows[more], left[more]
            put(own, left, self._priority(symbols[own, left], symbols[own, at[more]], left, width))

    @cached_property
    def ranks(self) -> dict[int, int]:
        keys, ranks, _ = self.merges
        return dict(zip(keys.tolist(), ranks.tolist(), strict=True))

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """The same for a single word, in plain lists: much faster where few words step together."""
        size, ranks, merged = len(symbols), self.ranks, self.merges[2].tolist()
        width = 1 << max(size - 1, 1).bit_length()
        none = int(_NONE)

        def priority(left: int, right: int) -> int:
            rank = ranks.get(symbols[left] << 32 | symbols[right])
            return none if rank is None else rank * width + left

        tree = [none] * (2 * width)
        tree[width : width + size - 1] = [priority(i, i + 1) for i in range(size - 1)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            following = after[at] = after[gone]
            symbols[at], symbols[gone] = merged[rank], -1
            put(gone, none)
            if following < size:
                before[following] = at
            put(at, priority(at, following) if following < size else none)
            if before[at] >= 0:
                put(before[at], priority(before[at], at))
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Token ids of each word as packed little-endian 32-bit integers."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data, starts = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - lengths
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        out: list[bytes] = [b""] * len(raw)
        for width in np.unique(widths).tolist():
            members = np.flatnonzero(widths == width)
            if len(members) < FEW_WORDS:
                for index in members.tolist():
                    symbols = self.letters[0][np.frombuffer(raw[index], np.uint8)]
                    symbols[-1:] = self.letters[1][raw[index][-1]]
                    out[index] = np.array(self._merge_one(symbols.tolist()), "<u4").tobytes()
                continue
            for part in np.array_split(members, -(-len(members) * width // (1 << 19))):
                size = lengths[part]
                places = np.minimum(starts[part, None] + np.arange(width), len(data) - 1)
                symbols = self.letters[0][data[places]]
                symbols[np.arange(len(part)), size - 1] = self.letters[1][data[starts[part] + size - 1]]
                symbols[np.arange(width) >= size[:, None]] = -1
                merged = self._merge(symbols, size)
                packed = merged[merged >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
                for index, first, last in zip(part.tolist(), [0, *ends[:-1]], ends, strict=True):
                    out[index] = packed[first:last]
        return out

    def _split(self, text: str) -> list[str]:
        """Words of a text; special tokens stay whole and are known words."""
        if not any(s in text for s in self.specials):
            if not text.isascii():
                # Letters are lowered one by one, so a final capital sigma gets no form of its own.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            return self.word_pattern.findall(text.lower())
        return list(chain.from_iterable([p] if p in self.specials else self._split(p) for p in self.special_pattern.split(text)))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit integers."""
        split = [self._split(t) for t in texts]
        if not self.known or len(self.known) > KNOWN_WORDS:
            self.known = {s: np.array([i], "<u4").tobytes() for s, i in self.specials.items()}
        fresh = list(set(chain.from_iterable(split)).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, self.encode_words(fresh), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_vocabulary(path: str) -> WordBpe:
    return WordBpe(Path(path).read_text(encoding="utf-8"))


def _runs_by_size(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def encode_documents(docs: DataFrame, vocabulary: WordBpe) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    Null and empty texts give no tokens. One row comes out for each row that goes in, repeated rows
    included; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.source)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, last in _runs_by_size(texts):
                ids = bpe.encode(texts[first:last])
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])
            pk.release_memory()

    return pk.documents(docs).mapInArrow(encode, _ENCODED).withColumn("doc_id", pk.real_id())


def decode_documents(encoded: DataFrame, vocabulary: WordBpe) -> DataFrame:
    """Add ``decoded``, the text of the packed ``ids``, to what ``encode_documents`` returned."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.source)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                decoded = pa.array([bpe.decode(i) for i in part.column("ids").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, _ENCODED + ", decoded string")


def bpe_round_trip_job(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``; digests of the ids and of the decoded texts."""
    import os

    vocabulary = read_vocabulary(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
