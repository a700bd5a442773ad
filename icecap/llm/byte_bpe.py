"""Byte-level BPE encoding and decoding of whole texts.

Encoding has two tiers. A text is split by the tokenizer's pattern; the distinct
pieces of a batch are looked up in a minimal perfect hash over the vocabulary,
which resolves every piece that is a token itself with one probe. The others are
merged from single bytes: short ones by looking for the lowest rank each time, long ones
with a heap of candidate pairs over a linked list, so a piece of n bytes costs O(n log n)
even when it is very long.

The vocabulary is read by the caller's process and travels with the task; its size
is fixed by the tokenizer, not by the data. Null texts are encoded as empty ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, repeat
from operator import or_

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Distinct pieces a task remembers before it starts afresh; bounds its memory only.
REMEMBERED_PIECES = 400_000
ROWS_AT_ONCE = 500
#: Up to this many bytes, looking through all ranks is faster than keeping a heap of them.
SHORT_PIECE = 100
NO_RANK = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """Minimal perfect hash from a fixed set of byte strings to 0 .. n - 1.

    Keys are put into small buckets; for each bucket, largest first, the first
    displacement is stored that sends all its keys to free slots. Buckets with a
    single key store their slot directly.
    """

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        self.buckets = max(1, len(keys) // 2)
        hashes = self._hash(keys)
        home = hashes % np.uint64(self.buckets)
        order = np.argsort(home, kind="stable")
        cuts = np.searchsorted(home[order], np.arange(self.buckets + 1))
        self.shift = np.zeros(self.buckets, np.int64)
        free = np.ones(self.size, bool)
        self.slots = np.zeros(len(keys), np.int64)
        by_size = np.argsort(-(np.diff(cuts)), kind="stable")
        singles = []
        for b in by_size:
            members = order[cuts[b]:cuts[b + 1]]
            if len(members) == 0:
                continue
            if len(members) == 1:
                singles.append((b, members[0]))
                continue
            first = 1
            while True:
                tries = self._place(hashes[members][None, :], np.arange(first, first + 32)[:, None])
                fits = free[tries].all(axis=1) & (np.diff(np.sort(tries, axis=1), axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                first += 32
            d = first + int(fits.argmax())
            at = tries[fits.argmax()]
            free[at] = False
            self.shift[b] = d
            self.slots[members] = at
        for (b, key), at in zip(singles, np.flatnonzero(free)):
            self.shift[b] = -at - 1
            self.slots[key] = at

    @staticmethod
    def _hash(keys: list[bytes]) -> np.ndarray:
        return np.fromiter((hash_bytes(k) for k in keys), np.uint64, len(keys))

    def _place(self, hashes: np.ndarray, shift) -> np.ndarray:
        mixed = (hashes ^ (np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed >> np.uint64(20)) % np.uint64(self.size)).astype(np.int64)

    def lookup(self, keys: list[bytes]) -> np.ndarray:
        """The only slot each key can have; the caller compares the key stored there."""
        hashes = self._hash(keys)
        shift = self.shift[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(shift < 0, -shift - 1, self._place(hashes, np.maximum(shift, 0)))


def hash_bytes(key: bytes) -> int:
    """64-bit hash of a byte string, equal in every process."""
    return int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little")


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte-level tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        tokens = list(ranks)
        self.table = PerfectHash(tokens)
        self.stored: list[bytes] = [b""] * self.table.size
        self.stored_id = [0] * self.table.size
        for token, slot in zip(tokens, self.table.slots.tolist()):
            self.stored[slot] = token
            self.stored_id[slot] = ranks[token]
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.byte_id = [ranks[bytes([b])] for b in range(256)]
        self.byte_id_left = [i << 32 for i in self.byte_id]
        self.pairs = {}
        for token, i in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = i

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of a piece outside the vocabulary: lowest rank first, then leftmost."""
        if len(piece) <= SHORT_PIECE:
            return self._merge_short(piece)
        ids = list(map(self.byte_id.__getitem__, piece))
        n = len(ids)
        pair = self.pairs.get
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        firsts = map(self.byte_id_left.__getitem__, piece)
        heap = [r << 40 | i for i, r in enumerate(map(pair, map(or_, firsts, ids[1:])))
                if r is not None]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & 0xFFFFFFFFFF
            j = after[i]
            if j >= n or ids[i] < 0 or pair(ids[i] << 32 | ids[j]) != (rank := top >> 40):
                continue
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := pair(rank << 32 | ids[k])) is not None:
                    heappush(heap, r << 40 | i)
            if (h := before[i]) >= 0 and (r := pair(ids[h] << 32 | rank)) is not None:
                heappush(heap, r << 40 | h)
        return tuple([x for x in ids if x >= 0])

    def _merge_short(self, piece: bytes) -> tuple[int, ...]:
        ids = list(map(self.byte_id.__getitem__, piece))
        pair = self.pairs.get
        # ranks[i] is that of ids[i] and ids[i + 1] together; the last id has no partner.
        ranks = list(map(pair, map(or_, map(self.byte_id_left.__getitem__, piece), ids[1:]), repeat(NO_RANK)))
        ranks.append(NO_RANK)
        while (rank := min(ranks)) != NO_RANK:
            i = ranks.index(rank)
            ids[i] = rank
            del ids[i + 1], ranks[i]
            if i + 1 < len(ids):
                ranks[i] = pair(rank << 32 | ids[i + 1], NO_RANK)
            if i:
                ranks[i - 1] = pair(ids[i - 1] << 32 | rank, NO_RANK)
        return tuple(ids)

    def resolve(self, pieces: list[str]) -> dict[str, tuple[int, ...]]:
        """Ids of distinct pieces: by the hash where the piece is a token, else by merging."""
        raw = [p.encode() for p in pieces]
        slots = self.table.lookup(raw).tolist() if raw else []
        stored, ids = self.stored, self.stored_id
        return {p: (ids[s],) if stored[s] == b else self.merge(b)
                for p, b, s in zip(pieces, raw, slots)}

    def encode_all(self, texts: list[str], known: dict[str, tuple[int, ...]] | None = None) -> list[list[int]]:
        """Ids of each text. ``known`` keeps resolved pieces between calls."""
        known = {} if known is None else known
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        split = regex.compile(self.pattern).findall
        pieces = [split(t) for t in texts]
        new = {p for own in pieces for p in own if p not in known}
        known.update(self.resolve(list(new)))
        ids_of = known.__getitem__
        return [list(chain.from_iterable(map(ids_of, own))) for own in pieces]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Rows of (id, ids array<int>): the token ids of every whole text.

    Repeated rows stay repeated. Needs no shuffle.
    """
    codec = ByteBpe(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for keys, texts in text_slices(batches):
            ids = codec.encode_all(texts, known)
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.list_(pa.int32()))], ["key", "ids"])

    field = docs.schema[id_column]
    schema = T.StructType([T.StructField("key", field.dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    out = docs.select(docs[id_column].alias("key"), docs[text_column].alias("text")).mapInArrow(encode, schema)
    return out.withColumnRenamed("key", id_column)


def round_trip(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Digest of each text's ids and of the bytes decoded from them.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one
    space) and ``decoded_sha256``. Ids never leave the task, which keeps the result
    small where only a check of the encoding is wanted.
    """
    codec = ByteBpe(read_ranks(ranks_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        decimal = {i: str(i) for i in codec.bytes_of}
        for keys, texts in text_slices(batches):
            counts, encoded, decoded = [], [], []
            for ids in codec.encode_all(texts, known):
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = T.StructType([T.StructField("key", docs.schema[id_column].dataType),
                           T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()),
                           T.StructField("decoded_sha256", T.StringType())])
    out = docs.select(docs[id_column].alias("key"), docs[text_column].alias("text")).mapInArrow(digest, schema)
    return out.withColumnRenamed("key", id_column)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of (key, text) batches, some rows at a time; null texts as empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]
