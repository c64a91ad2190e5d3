"""Source audit, quality classifier and hard negatives, against brute-force versions and held-out labels."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from nutrimart.llm import divergence, hard_negatives, word_quality

DOCS = "doc_id long, text string, lang string, source string, value long"


def plain_audit(rows, min_docs, top):
    counts, within, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        within[lang or ""].update(set(words))
    for (lang, source), own in counts.items():
        kept = [t for t, n in within[lang].items() if n >= min_docs]

        def rates(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def ranked(part, found, top=None):
            found = sorted(found, key=lambda f: (-f[1], f[0].encode()))[:top]
            return [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(found, 1)]

        p, everywhere = rates(own), rates(sum((c for (other, _), c in counts.items() if other == lang), Counter()))
        differ = lambda q, t: (p[t] - q[t]) ** 2 // (p[t] + q[t])
        others = {other: rates(c) for (l, other), c in counts.items() if l == lang and other != source}
        out += ranked("pair", [(other, sum(differ(q, t) for t in kept)) for other, q in others.items()])
        out += ranked("term", [(t, differ(everywhere, t)) for t in kept if own[t] and p[t] > everywhere[t]], top)
    return out


@pytest.mark.parametrize("block", [50_000, 7])
def test_source_audit_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    pick = random.Random(2)
    words = ["Éa", "b", "C", "don't", "x1y", "日本", "e", "ÉA", "c", "zz", "longer", "Word"]
    rows = [(i, " ".join(pick.choices(words, range(1, 13), k=pick.randint(0, 40))), pick.choice(["en", "fr", None]), pick.choice("abcd"), i) for i in range(150)]
    # A source of its own without any term, a language without kept terms, nulls and a repeated row.
    rows += [(200, "12 !", "en", "none", 0), (201, "rare", "xx", "a", 0), (202, None, "xx", None, 0), (203, "w" * 50_000, "en", "a", 0), rows[0]]
    got = divergence.audit(spark.createDataFrame(rows, DOCS), min_docs=10).collect()
    assert sorted(map(tuple, got)) == sorted(plain_audit(rows, 10, 10))
    assert any(r.lang == "xx" and r.value == 0 for r in got)


def test_source_audit_of_nothing(spark):
    assert divergence.audit(spark.createDataFrame([], DOCS)).count() == 0


def test_rates_are_exact_for_very_large_counts():
    counts, total = np.array([10**13, 3, 10**13]), 3 * 10**14 + 7
    assert divergence.rates(counts, total, 5).tolist() == [1 + 10**9 * (int(n) + 2) // (total + 10) for n in counts]


def plain_negatives(rows, every):
    kept = {}
    for i, label, vector in sorted(r for r in rows if None not in r and None not in r[2]):
        kept.setdefault(i, (label, vector))
    out = []
    for anchor in (i for i in kept if i % every == 0):
        label, vector = kept[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in kept.items() if i != anchor)
        for falling, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, l in scored if l != label and 30 * -falling <= -100 * s <= 90 * -falling][:10]
            out += [(anchor, positive, rank, i, -falling, s) for rank, (i, s) in enumerate(fits, 1)]
    return out


@pytest.mark.parametrize("rows_in_block", [8192, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", rows_in_block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    pick = random.Random(3)
    rows = [(i, pick.randrange(3), [pick.randint(-3, 9) for _ in range(3)]) for i in range(200)]
    # Many equal vectors, repeated and conflicting ids, nulls, other lengths, and numbers too large for floats.
    rows += [(1000 + i, i % 2, [5, 5, 5]) for i in range(60)] + rows[:20] + [(10, 2, [9, 9, 9]), (300, None, [1]), (None, 1, [1]), (310, 1, None), (320, 1, [None])]
    rows += [(330, 1, [2]), (340, 0, []), (350, 9, [2**30 + 1, 1, 0]), (351, 9, [2**30 + 3, 0, 0]), (352, 8, [2**29 + 1, 1, 1])]
    table = spark.createDataFrame(rows, "id long, label long, vector array<long>")
    got = hard_negatives.mine(table, table.where("id % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(rows, 10)) and len(got) > 500


def test_embeddings_without_use_are_left_out(spark):
    rows = [(i, [i % 5 + 1.0, 1.0], i % 3) for i in range(120)] + [(200, [float("nan"), 1.0], 1), (300, [float("inf")], 1), (400, None, 1), (500, [1.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.mine_embeddings(table).collect()
    assert {r.anchor_id for r in found} == {0, 100}
    assert hard_negatives.mine_embeddings(table.limit(0)).count() == 0


def test_quality_of_held_out_texts(spark):
    pick = random.Random(4)
    stems = ["bado", "kelu", "mira", "tos", "venn", "ur", "alpi", "sorn"]

    def text(good):
        words = pick.choices(stems, k=pick.randint(20, 80))
        return " ".join(words if good else [w.upper() + "!!" for w in words] if pick.random() < 0.5 else [w for w in words for _ in range(4)])

    labels = [(i, int(pick.random() < 0.8)) for i in range(600)]
    rows = [(i, text(good), None, "s", i) for i, good in labels] + [(900, None, None, None, 0), (901, "", None, None, 0), (902, "bado " * 100_000, None, None, 0), (None, "kelu", None, None, 0)]
    docs, known = spark.createDataFrame(rows, DOCS), spark.createDataFrame([*labels, (1, None), (None, 1)], "doc_id long, quality int")
    found = word_quality.predict_quality(docs, known).collect()
    truth = dict(labels)
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(found) == len(rows) and len(held) > 80 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.95
    clashing = word_quality.score(docs.withColumnRenamed("value", "score"), word_quality.train([], []))
    assert clashing.columns == ["doc_id", "text", "lang", "source", "score", "predicted"] and clashing.first().score == 0.5
    assert word_quality.predict_quality(docs.limit(0), known.limit(0)).count() == 0
