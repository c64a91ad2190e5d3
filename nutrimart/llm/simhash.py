"""Near-duplicate documents by SimHash fingerprints, linked through Golay-code keys.

A 64-bit fingerprint is cut into three segments of 22, 21 and 21 bits. Two fingerprints that
differ in at most two bits agree on one segment entirely and differ in at most one bit of the next
(counting round), whichever bits they are. So the key of a fingerprint is a segment's exact value
together with the index of the Golay codeword nearest to the next segment. The perfect binary Golay
code assigns every 23-bit word to exactly one codeword within three bits; a word and its one-bit
neighbours lie around about six codewords. Each fingerprint is stored under its own codeword and
looked up under all of these, and every pair that meets is verified by its bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrimart.llm.components import connected_components
from nutrimart.runtime import shared_dir

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Largest bit distance that the keys cover.
MAX_BITS = 2
#: Start and width of the three fingerprint segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b110001110101
#: A key with more stored fingerprints than this is linked through shared one-bit neighbours.
CROWDED = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half the XXH64 hashes of the shingles.

    Words are separated by ASCII white space, A-Z are lower-cased and repeated shingles count each
    time. A text with fewer words than a shingle has one shingle of all its words; a null or a text
    without words has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0] + [end + 1 for end in ends[:-1]]
    digest, n = xxhash.xxh64_digest, max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        spans = zip(starts[at : min(n, at + (1 << 14))], ends[at + min(shingle_words, len(words)) - 1 :])
        hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, bits) of every row of ``docs`` (doc_id, text); bits is the fingerprint as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits.view(np.int64))], ["doc_id", "text_hash", "bits"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text).mapInArrow(run, "doc_id long, text_hash long, bits long")


def golay_decoder() -> np.ndarray:
    """For each of the 2048 syndromes, the error pattern of at most three bits that causes it."""
    patterns = np.zeros(2048, np.int64)
    bits = [1 << i for i in range(23)]
    for a in [0, *bits]:
        for b in [0, *bits]:
            for c in [0, *bits]:
                patterns[_syndrome(np.array([a | b | c]))[0]] = a | b | c
    return patterns


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words after division by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return rest


def nearest_codewords(words: np.ndarray, decoder: np.ndarray) -> np.ndarray:
    """12-bit index of the only codeword within three bits of each 23-bit word."""
    return (words ^ decoder[_syndrome(words)]) >> 11


def golay_keys(bits: np.ndarray, decoder: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints: (row, key, stored); each row is stored under three keys and looked up under about 18."""
    bits = bits.view(np.uint64)
    cut = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys, stored = [], [], []
    for i, exact in enumerate(cut):
        near, width = cut[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]
        flips = np.array([0] + [1 << b for b in range(width)])
        codes = nearest_codewords((near[:, None] ^ flips).ravel(), decoder).reshape(len(bits), -1)
        prefix = (i << 60) | (exact << 12)
        rows.append(np.arange(len(bits)))
        keys.append(prefix | codes[:, 0])
        stored.append(np.ones(len(bits), bool))
        codes.sort(axis=1)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append(prefix[row] | codes[row, column])
        stored.append(np.zeros(len(row), bool))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(stored)


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints (``bits``) within MAX_BITS bits."""
    spark = prints.sparkSession
    decoder = spark.sparkContext.broadcast(golay_decoder())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            row, key, stored = golay_keys(frame["bits"].to_numpy(), decoder.value)
            yield pd.DataFrame({"key": key, "stored": stored, "bits": frame["bits"].to_numpy()[row]})

    keyed = prints.select("bits").mapInPandas(run, "key long, stored boolean, bits long").checkpoint()
    stored, looked_up = keyed.where("stored"), keyed.where("not stored")
    crowded = stored.groupBy("key").count().where(F.col("count") > CROWDED).select("key")
    pairs = (
        looked_up.join(crowded, "key", "left_anti")
        .join(stored.select("key", F.col("bits").alias("other")), "key")
        .where((F.col("bits") != F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= MAX_BITS))
        .select(F.col("bits").alias("a"), F.col("other").alias("b"))
    )
    # Fingerprints are within two bits exactly if some word is within one bit of both. Around such a
    # word lie 65 fingerprints at most, all within two bits of each other, so one star links them.
    around = F.array(F.lit(0).cast("long"), *[F.lit(1).cast("long") if b == 0 else F.shiftleft(F.lit(1).cast("long"), b) for b in range(64)])
    balls = (
        keyed.join(crowded, "key", "left_semi").select("bits").distinct()
        .select("bits", F.explode(around).alias("flip"))
        .select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("word"))
        .groupBy("word").agg(F.collect_list("bits").alias("near")).where(F.size("near") > 1)
        .select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    )
    return pairs.unionByName(balls).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two differing bits.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns one row per input row:
    doc_id, text_hash, bits (the fingerprint as a signed long), group (the group's smallest fingerprint) and
    component_id, the smallest doc_id reachable, which is null if no row of the group has one.
    Null and blank texts have fingerprint zero and are linked like any other. Rows that repeat a
    doc_id each get a row. Fingerprints are written to the checkpoint folder once; all linking works
    on distinct fingerprints, so copies of one text never multiply.
    """
    shared_dir(docs.sparkSession)
    marked = with_fingerprints(docs, shingle_words).checkpoint()
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(_links(prints)).select(F.col("node").alias("bits"), "component")
    grouped = prints.join(linked, "bits", "left").select("bits", "first_id", F.coalesce("component", "bits").alias("group"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("first_id").alias("component_id")), "group")
    return marked.join(named, "bits").select("doc_id", "text_hash", "bits", "group", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Texts are told apart by their hash too, so a doc_id that repeats with another text loses nothing of its
    own; rows equal in both collapse to one. Rows without a doc_id cannot be told apart and are kept as they are.
    """
    found = near_duplicates(docs, shingle_words).where("doc_id is not null").select("group", F.struct("doc_id", "text_hash").alias("_row"))
    first = found.groupBy("group").agg(F.min("_row").alias("_first"))
    dropped = found.join(first, "group").where("_row <> _first").select("_row").distinct()
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    kept = docs.withColumn("_row", row).join(dropped, "_row", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["_row"]).unionByName(kept.where("doc_id is null")).select(*[F.col(f"`{c}`") for c in docs.columns])
