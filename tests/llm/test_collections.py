"""Operators that compare or choose among documents, against brute-force versions."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from nutrimart.llm import hamming, mixing, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(pick, n):
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


def reachable(n, linked):
    first = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(a):
                if linked(a, b):
                    first[a] = first[b] = min(first[a], first[b])
    return first


def plain_print(text):
    words = (text or "").split()
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(spark):
    pick = random.Random(3)
    base = prose(pick, 400).split()
    texts = [None, "", "one two", "one two"]
    for i in range(60):
        changed = list(base)
        changed[(7 * i) % 400] = f"w{i}"
        texts.append(" ".join(changed))
    texts += [prose(pick, 50) for _ in range(10)]
    prints = [plain_print(t) for t in texts]
    want = reachable(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i].bits % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == want
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == set(want)


def test_crowded_keys_and_ordinary_keys_give_the_same_links(spark, monkeypatch):
    pick = random.Random(8)
    near = {0}
    while len(near) < 80:
        near.add(pick.choice(sorted(near)) ^ (1 << pick.randrange(63)))
    bits = sorted(near | {pick.getrandbits(63) for _ in range(40)})
    want = reachable(len(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    prints = spark.createDataFrame([(b, i) for i, b in enumerate(bits)], "bits long, first_id long")
    for crowded in (0, 4, 1000):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        groups = {r.node: r.component for r in simhash.connected_components(simhash._links(prints)).collect()}
        assert [bits.index(groups.get(b, b)) for b in bits] == want


def test_golay_codewords_are_within_three_bits():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    nearest = simhash.nearest_codewords(words, decoder := simhash.golay_decoder())
    moved = words ^ decoder[simhash._syndrome(words)]
    assert (simhash._syndrome(moved) == 0).all() and max(int(x).bit_count() for x in words ^ moved) <= 3
    assert (nearest == moved >> 11).all()


def covered(rows, doc, first, stop):
    return {i for r in rows if r.doc_id == doc for i in range(r.first_word, r.first_word + r.n_words)} >= set(range(first, stop))


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 60), ("c", 30), (None, 10)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1: b, c and null stop at three times their size, a takes the rest.
    assert got == {"a": 700.0, "b": 180.0, "c": 90.0, None: 30.0}


def test_the_mix_comes_near_its_targets_and_repeats(spark):
    pick = random.Random(6)
    rows = [(i, "w " * pick.randint(0, 200), None, ["x", "y", "z", None][min(3, i // 150)], None) for i in range(500)]
    docs = spark.createDataFrame(rows + rows[:3], DOCS)
    mixed = mixing.mix_by_words(docs).collect()
    assert sorted(mixed, key=str) == sorted(mixing.mix_by_words(docs.repartition(5)).collect(), key=str) and len(mixed) == 503
    totals = {}
    for r in mixed:
        totals[r.source_size, r.target] = totals.get((r.source_size, r.target), 0) + r.taken
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert all(abs(taken - target) <= 0.02 * target for (_, target), taken in totals.items())
    assert mixing.mix_by_words(docs.limit(0)).count() == 0 and mixing.take_copies(docs).columns == docs.columns


def test_nearest_codes_match_brute_force(spark):
    pick = random.Random(7)
    codes = [pick.getrandbits(12) << pick.randrange(40) for _ in range(150)] + [5] * 30
    rows = spark.createDataFrame([*enumerate(codes), (999, None), (None, 3), (0, codes[0])], "id long, code long")
    found = {}
    for r in hamming.nearest_codes(rows, rows.where(F.col("id") % 15 == 0), k=4).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.distance, r.id))
    for q in range(0, 180, 15):
        want = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:4]
        assert sorted(found[q]) == [(rank, *pair) for rank, pair in enumerate(want, 1)]
