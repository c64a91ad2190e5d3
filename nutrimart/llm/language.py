"""Language identification by prediction by partial matching (PPM).

Each language has a context tree over the bytes of its sample texts: after up to ORDER preceding
symbols, how often did each next symbol follow? A symbol that was not seen after a context costs an
escape and is then coded after the next shorter one, down to a uniform guess (escape method C). The
statistics are frozen after training, so a text's exact code length under a language is a sum of
table entries, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrimart.llm.arrow_text import text_runs

#: Longest context, in symbols.
ORDER = 3
#: Most frequent bytes that keep a symbol of their own; all others share one. The tables take
#: SYMBOLS ** (ORDER + 1) * 4 bytes for each language.
SYMBOLS = 40
#: Expected number of sample texts drawn for each language: the bound on what training gathers.
SAMPLE_TEXTS = 400
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Code lengths in bits: ``bits[context and next symbol, language]``."""

    languages: list[str]
    symbol_of: np.ndarray
    blank: int
    order: int
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text under each language; an empty text has none."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled) and self.languages:
            contexts = _contexts(self.symbol_of[data], offsets[:-1][filled], self.order, SYMBOLS, self.blank)
            total[filled] = np.add.reduceat(self.bits[contexts], offsets[:-1][filled], axis=0, dtype=np.float64)
        return total


def _contexts(symbols: np.ndarray, starts: np.ndarray, order: int, size: int, blank: int) -> np.ndarray:
    """Table row of each position: its ``order`` preceding symbols and its own; a text starts after blanks."""
    row = symbols.astype(np.int32)
    for back in range(1, order + 1):
        before = np.full(len(symbols), blank, np.int32)
        before[back:] = symbols[:-back] if back < len(symbols) else []
        for i in range(back):
            at = starts + i
            before[at[at < len(symbols)]] = blank
        row += before * size**back
    return row


def train(samples: dict[str, list[str]], order: int = ORDER) -> LanguageModel:
    """Fit one context tree for each language on its sample texts."""
    languages = sorted(samples)
    texts = {name: [t.encode("utf-8", "replace") for t in samples[name] if t] for name in languages}
    fold = np.arange(256)
    fold[65:91] += 32
    fold[9:14] = 32
    seen = sum((np.bincount(fold[np.frombuffer(b"".join(t), np.uint8)], minlength=256) for t in texts.values()), np.zeros(256, np.int64))
    seen[32] = seen.sum() + 1
    own = np.argsort(-seen, kind="stable")[: SYMBOLS - 1]
    symbol = np.full(256, SYMBOLS - 1, np.uint8)
    symbol[own] = np.arange(len(own))
    symbol = symbol[fold]
    tables = []
    for name in languages:
        data = np.frombuffer(b"".join(texts[name]), np.uint8)
        starts = np.cumsum([0, *map(len, texts[name])])[:-1]
        bits = np.full(SYMBOLS, np.log2(SYMBOLS))
        for k in range(order + 1):
            rows = _contexts(symbol[data], starts, k, SYMBOLS, symbol[32])
            bits = _code_table(np.bincount(rows, minlength=SYMBOLS ** (k + 1)).reshape(-1, SYMBOLS), bits)
        tables.append(bits.ravel().astype(np.float32))
    return LanguageModel(languages, symbol, int(symbol[32]), order, np.stack(tables, axis=1) if tables else np.zeros((0, 0)))


def _code_table(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Bits of every next symbol after every context; ``shorter`` has those after the contexts' last symbols."""
    total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    below = np.broadcast_to(shorter.reshape(-1, SYMBOLS), (len(counts) // max(1, shorter.size // SYMBOLS), shorter.size // SYMBOLS, SYMBOLS)).reshape(counts.shape)
    with np.errstate(divide="ignore"):
        escape = np.where(total > 0, np.log2(total + kinds) - np.log2(np.maximum(kinds, 1)), 0)
        return np.where(counts > 0, np.log2(total + kinds) - np.log2(counts), escape + below)


def train_on(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, order: int = ORDER) -> LanguageModel:
    """Fit on a bounded sample of labelled rows of ``docs`` (doc_id, text, lang).

    About ``sample_texts`` texts of each language are drawn by a hash of doc_id, so the same rows
    give the same model. Rows without a text or a language are not used.
    """
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return train({}, order)
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample_texts / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30)
    samples: dict[str, list[str]] = {name: [] for name in sizes}
    for row in labelled.where(draw).select("lang", "text").collect():
        samples[row["lang"]].append(row["text"])
    return train({name: texts for name, texts in samples.items() if texts}, order)


def identify(docs: DataFrame, model: LanguageModel, to: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and its score to every row of ``docs``, judged by the whole ``text`` alone.

    score is the probability of the chosen language if all were equally likely before. A text that
    is null, empty or without any letter is ``und`` with score 0, as is every text if the model
    knows no language. Equal code lengths go to the first language by name. ``to`` names the two new
    columns; columns already called so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        ascii_letter = np.zeros(256, bool)
        ascii_letter[65:91] = ascii_letter[97:123] = True
        for batch in batches:
            text, names, scores = batch.column(len(others)), [], []
            for start, end, data, offsets in text_runs(text):
                letters = np.concatenate([[0], np.cumsum(ascii_letter[data])])[offsets]
                bits = model.code_lengths(data, offsets)
                for i in range(end - start):
                    known = model.languages and (letters[i + 1] > letters[i] or any(map(str.isalpha, text[start + i].as_py() or "")))
                    best = int(bits[i].argmin()) if known else 0
                    names.append(model.languages[best] if known else UNDETERMINED)
                    scores.append(1 / float(np.exp2(np.minimum(bits[i][best] - bits[i], 0)).sum()) if known else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*others, *to])

    source = docs.select(*[F.col(f"`{c}`") for c in others], F.col("text").cast("string").alias("_text"))
    schema = source.drop("_text").withColumns({to[0]: F.lit(""), to[1]: F.lit(0.0)}).schema
    return source.mapInArrow(run, schema)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language can be identified, learnt from the rows that name theirs in ``lang``.

    Texts without a letter go. If no row names its language, nothing can be told apart and every text with a
    letter stays. All columns stay as they are.
    """
    model = train_on(docs)
    if not model.languages:
        return docs.where(F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)))
    marked = identify(docs, model, ("_language", "_language_score"))
    return marked.where(F.col("_language") != UNDETERMINED).select(*[F.col(f"`{c}`") for c in docs.columns])


def held_out(doc_id) -> F.Column:
    """Whether a document is kept out of training: by the checksum of its id, a third are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, learnt from those not held out."""
    model = train_on(docs.where(~held_out(F.col("doc_id"))))
    ids = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify(ids, model).select("doc_id", "held_out", "lang_pred", "score")
