"""Byte-level BPE encoding and decoding with a published rank file.

A text is split into pre-tokens by a pattern. A pre-token that is itself in the vocabulary is
resolved by one probe of a minimal perfect hash; any other is merged pair by pair, lowest rank
first, with a heap over a linked list of its bytes. For a word of usual length a search through the few
ranks is faster than the heap and gives the same ids.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: How a text is cut before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that a task spends on remembering pre-tokens and their ids before it starts afresh.
REMEMBERED = 48 << 20
#: Texts that a task turns into numbers at a time.
TEXTS_AT_ONCE = 500
#: Pre-tokens of up to so many bytes are merged without a heap.
SHORT = 48
_MASK = (1 << 64) - 1
_SPREAD = 0x9E3779B97F4A7C15


class Tokenizer:
    """A vocabulary of byte strings, numbered by merge rank, in a minimal perfect hash."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> None:
        """``tokens`` lists the vocabulary by id; every single byte must be in it."""
        self.tokens, self.pattern = tokens, pattern
        self._build()
        self._bytes = [self.id_of(bytes([b])) for b in range(256)]
        if None in self._bytes:
            raise ValueError("the vocabulary must hold every single byte")
        number_of = {token: number for number, token in enumerate(tokens)}
        # Every way to cut a token into two others, as left id * size + right id.
        self._pairs = {
            number_of[token[:cut]] * len(tokens) + number_of[token[cut:]]: number
            for number, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in number_of and token[cut:] in number_of
        }

    @classmethod
    def from_ranks(cls, data: bytes, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Read the text of a rank file: one base64 token and its rank a line; ranks have no gap."""
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, data.splitlines()))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError("ranks must be 0, 1, 2, ...")
        return cls([token for _, token in ranked], pattern)

    def _build(self) -> None:
        """Hash and displace: buckets of two tokens on average, largest first, each get the first
        displacement that sends all their tokens to free slots; single tokens take what is left."""
        size = len(self.tokens)
        self._buckets = size // 2 + 1
        members: dict[int, list[int]] = {}
        hashes = [xxh64_intdigest(token) for token in self.tokens]
        for number, hashed in enumerate(hashes):
            members.setdefault(hashed % self._buckets, []).append(number)
        shift, slots = [0] * self._buckets, [-1] * size
        singles = []
        for bucket, numbers in sorted(members.items(), key=lambda item: -len(item[1])):
            if len(numbers) == 1:
                singles.append((bucket, numbers[0]))
                continue
            move = 0
            while True:
                places = {self._place(hashes[n], move, size) for n in numbers}
                if len(places) == len(numbers) and all(slots[p] < 0 for p in places):
                    break
                move += 1
            shift[bucket] = move
            for n in numbers:
                slots[self._place(hashes[n], move, size)] = n
        free = (slot for slot, number in enumerate(slots) if number < 0)
        for (bucket, number), slot in zip(singles, free):
            shift[bucket] = -slot - 1
            slots[slot] = number
        self._shift, self._slots = shift, slots

    @staticmethod
    def _place(hashed: int, move: int, size: int) -> int:
        return (((hashed ^ (move * _SPREAD)) * _SPREAD & _MASK) >> 20) % size

    def id_of(self, piece: bytes) -> int | None:
        """Id of a byte string, or None if it is not in the vocabulary."""
        hashed = xxh64_intdigest(piece)
        move = self._shift[hashed % self._buckets]
        number = self._slots[-move - 1 if move < 0 else self._place(hashed, move, len(self._slots))]
        return number if self.tokens[number] == piece else None

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of a byte string outside the vocabulary."""
        return self._merge_short(piece) if len(piece) <= SHORT else self._merge_long(piece)

    def _merge_short(self, piece: bytes) -> tuple[int, ...]:
        size, join = len(self.tokens), self._pairs.get
        ids = [self._bytes[b] for b in piece]
        # What each part and the next one would become; ``size`` if that is no token.
        joined = [join(left * size + right, size) for left, right in zip(ids, ids[1:])]
        while joined and (rank := min(joined)) < size:
            at = joined.index(rank)
            ids[at] = rank
            del ids[at + 1], joined[at]
            if at < len(joined):
                joined[at] = join(rank * size + ids[at + 1], size)
            if at:
                joined[at - 1] = join(ids[at - 1] * size + rank, size)
        return tuple(ids)

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same with a heap, whose work grows little faster than the length.

        ``after`` and ``before`` link the starts of the current parts, ``joined`` holds what a part
        and the next one would become, and the heap orders these by (rank, start). An entry that no
        longer agrees with ``joined`` is passed over.
        """
        n, size, join = len(piece), len(self.tokens), self._pairs.get
        ids = [self._bytes[b] for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        joined = [join(left * size + right) for left, right in zip(ids, ids[1:])] + [None]
        heap = [rank << 32 | start for start, rank in enumerate(joined) if rank is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            rank, start = entry >> 32, entry & 0xFFFFFFFF
            if joined[start] != rank:
                continue
            gone = after[start]
            after[start] = end = after[gone]
            ids[start], ids[gone], joined[gone], joined[start] = rank, -1, None, None
            if end < n:
                before[end] = start
                joined[start] = new = join(rank * size + ids[end])
                if new is not None:
                    heapq.heappush(heap, new << 32 | start)
            if (left := before[start]) >= 0:
                joined[left] = new = join(ids[left] * size + rank)
                if new is not None:
                    heapq.heappush(heap, new << 32 | left)
        return tuple([number for number in ids if number >= 0])

    def encoder(self):
        """A function from text to its list of ids that remembers the pre-tokens it has met, within REMEMBERED bytes."""
        import regex

        split, known = regex.compile(self.pattern).findall, _Remembered(self)

        def encode(text: str) -> list[int]:
            if known.used > REMEMBERED:
                known.clear()
                known.used = 0
            return list(chain.from_iterable(map(known.__getitem__, split(text))))

        return encode

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Remembered(dict):
    """Pre-token to ids, computed at first sight. One that is too long to return is not kept."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.used = tokenizer, 0

    def __missing__(self, text: str) -> tuple[int, ...]:
        piece = text.encode("utf-8", "replace")
        number = self.tokenizer.id_of(piece)
        ids = self.tokenizer.merge(piece) if number is None else (number,)
        if len(piece) < 1000:
            self[text] = ids
            # The entry itself takes about 100 bytes; the ids are shared with the vocabulary.
            self.used += 100 + sys.getsizeof(text) + sys.getsizeof(ids)
        return ids


def load(path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Tokenizer of the rank file at a path that the driver can open; executors get a broadcast."""
    with open(os.fspath(path), "rb") as file:
        return Tokenizer.from_ranks(file.read(), pattern)


def encode(texts: DataFrame, tokenizer: Tokenizer, column: str = "text", to: str = "ids") -> DataFrame:
    """Add the token ids of ``column`` as the array column ``to``; all rows and other columns stay.

    Special tokens are never produced: their strings are ordinary text. A null or empty text has an
    empty array. A column already called ``to`` is replaced.
    """
    spark, others = texts.sparkSession, [c for c in texts.columns if c != to]
    shared = spark.sparkContext.broadcast(tokenizer)
    source = texts.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{column}`").cast("string").alias(to))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = shared.value.encoder()
        for batch in _small(batches):
            yield _replace_last(batch, _lists([np.array(encode_text(t or ""), np.int32) for t in batch.columns[-1].to_pylist()]))

    return source.mapInArrow(run, source.withColumn(to, F.expr("array(0)")).schema)


def decode(encoded: DataFrame, tokenizer: Tokenizer, column: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of ``column`` stand for as the binary column ``to``; null ids decode to no bytes."""
    spark, others = encoded.sparkSession, [c for c in encoded.columns if c != to]
    shared = spark.sparkContext.broadcast(tokenizer)
    source = encoded.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{column}`").alias(to))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(ids.values.tolist() if ids.is_valid else []) for ids in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], names=batch.schema.names)

    return source.mapInArrow(run, source.withColumn(to, F.lit(b"")).schema)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _replace_last(batch: pa.RecordBatch, *columns: pa.Array, names: tuple[str, ...] = ()) -> pa.RecordBatch:
    """The batch with other columns in place of its last one."""
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], *(names or batch.schema.names[-1:])])


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32), pa.int32()))


def round_trip(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the column ``text`` by ids, its token ids, and decoded, the bytes that these stand for.

    Both are made in one step, which checks an encoding without moving the ids twice. Nulls count as
    empty texts; columns already called ids or decoded are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)
    others = [F.col(f"`{c}`") for c in texts.columns if c not in ("text", "ids", "decoded")]
    source = texts.select(*others, F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        encode_text = tokenizer.encoder()
        for batch in _small(batches):
            ids, decoded = [], []
            for text in batch.columns[-1]:
                found = encode_text(text.as_py() or "")
                ids.append(np.array(found, np.int32))
                decoded.append(tokenizer.decode(found))
            yield _replace_last(batch, _lists(ids), pa.array(decoded, pa.binary()), names=("ids", "decoded"))

    return source.mapInArrow(run, source.select(*others, F.expr("array(0)").alias("ids"), F.lit(b"").alias("decoded")).schema)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document: a checkable digest of the
    ids, as decimals joined by commas, and of the bytes that they decode to."""
    return round_trip(docs.select("doc_id", "text"), load(rank_file)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
