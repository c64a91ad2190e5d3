"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index: a few +1 and -1 in a long row of zeros, drawn from the word itself. A
word's vector is the sum of the indexes of the words around it in the training texts, so words used alike have
similar vectors. A document is the mean of its words' vectors. A network with one hidden layer turns it into a
score, and a temperature fitted on texts that the network has not seen makes the scores probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled texts that the classifier is fitted on, and the longest text among them, in characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 6000, 20_000
#: Length of a word vector and how many entries of a word's index are not zero.
SIZE, MARKS = 128, 8
#: Words on either side that count as a word's context.
REACH = 2
#: Rarer words of the training texts are treated as unknown.
MIN_TIMES = 10
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 30, 64, 0.003, 1e-4
#: Part of the training texts that only the temperature is fitted on.
CALIBRATION = 5
#: Score from which a text is predicted to be good.
GOOD = 0.3
_WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


#: What stands for unknown words, and the mark of a word said again at once or after one other.
_SHAPES = ["<lower>", "<title>", "<upper>", "<mixed>", "<number>", "<signs>", "<again>"]


def _shape(word: str) -> str:
    if word.islower():
        return "<lower>"
    if not word[0].isalpha():
        return "<number>" if word[0].isdigit() else "<signs>"
    return "<title>" if len(word) == 1 or word[1:].islower() else "<upper>" if word.isupper() else "<mixed>"


def indexes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of every word's index, drawn from the word and so the same on every machine."""
    drawn = np.frombuffer(b"".join(blake2b(w.encode("utf-8", "replace"), digest_size=MARKS).digest() for w in words), np.uint8).reshape(-1, MARKS)
    step = SIZE // MARKS
    return np.arange(MARKS) * step + (drawn >> 1) % step, np.where(drawn & 1, 1.0, -1.0)


@dataclass
class WordVectors:
    """Number of each known word, and the vectors by number; the last ones stand for shapes of unknown words."""

    number: dict[str, int]
    vectors: np.ndarray

    def numbers(self, words: Iterable[str]) -> list[int]:
        number = self.number
        return [number[w] if w in number else number[_shape(w)] for w in words]

    def pool(self, text: str | None) -> np.ndarray:
        """Mean vector of all words of a text, with ``<again>`` for each repeat; zeros for a text without words."""
        words = _WORD.findall(text or "")
        if not words:
            return np.zeros(self.vectors.shape[1])
        times = Counter(words)
        again = sum(map(eq, words, words[1:])) + sum(map(eq, words, words[2:]))
        counts = np.array([*times.values(), again], np.float64)
        return counts @ self.vectors[[*self.numbers(times), self.number["<again>"]]] / len(words)


def learn_words(texts: list[str]) -> WordVectors:
    """Add up the indexes of the words around each word; a vector has length 1 afterwards."""
    times = Counter(word for text in texts for word in _WORD.findall(text))
    words = sorted(word for word, n in times.items() if n >= MIN_TIMES) + _SHAPES
    model = WordVectors({word: i for i, word in enumerate(words)}, np.zeros((len(words), SIZE), np.float32))
    gap = np.full(REACH, -1)
    line = np.concatenate([part for text in texts for part in (np.array(model.numbers(_WORD.findall(text)), np.int64), gap)] or [gap])
    places, signs = indexes(words)
    for away in range(1, REACH + 1):
        for word, near in ((line[:-away], line[away:]), (line[away:], line[:-away])):
            both = (word >= 0) & (near >= 0)
            pairs, n = np.unique(word[both] * len(words) + near[both], return_counts=True)
            word, near = np.divmod(pairs, len(words))
            for mark in range(MARKS):
                # A frequent neighbour tells little, so pairs count by the square root of their number.
                cells = np.bincount(word * SIZE + places[near, mark], np.sqrt(n) * signs[near, mark], len(words) * SIZE)
                model.vectors += cells.reshape(-1, SIZE)
    # A word's own index keeps it apart from others with the same neighbours.
    model.vectors /= np.maximum(np.linalg.norm(model.vectors, axis=1, keepdims=True), 1e-9)
    np.add.at(model.vectors, (np.arange(len(words))[:, None], places), signs / np.sqrt(MARKS))
    model.vectors /= np.maximum(np.linalg.norm(model.vectors, axis=1, keepdims=True), 1e-9)
    return model


@dataclass
class Network:
    """Two layers: hidden units with tanh, then log odds, divided by a temperature."""

    mean: np.ndarray
    spread: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.tanh(_with_one((rows - self.mean) / self.spread) @ self.inner)
        return _with_one(hidden) @ self.outer / self.temperature

    def chances(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -500, 500)))


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def fit_network(rows: np.ndarray, good: np.ndarray, seed: int = 1) -> Network:
    """Fit by Adam on the logistic loss, then fit the temperature on every CALIBRATION-th row, left out before."""
    held = np.arange(len(rows)) % CALIBRATION == 0
    seen, target = rows[~held], good[~held]
    net = Network(seen.mean(axis=0), seen.std(axis=0) + 1e-6, np.zeros(0), np.zeros(0))
    draw, x = np.random.default_rng(seed), _with_one((seen - net.mean) / net.spread)
    weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN + 1)]
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(x))
        for start in range(0, len(x), BATCH):
            part, step = order[start : start + BATCH], step + 1
            hidden = _with_one(np.tanh(x[part] @ weights[0]))
            error = (1 / (1 + np.exp(-hidden @ weights[1])) - target[part]) / len(part)
            back = np.outer(error, weights[1][:-1]) * (1 - hidden[:, :-1] ** 2)
            for i, slope in enumerate((x[part].T @ back, hidden.T @ error)):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] -= RATE * (first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8) + DECAY * weights[i])
    net.inner, net.outer = weights
    odds, sign = net.log_odds(rows[held]), np.where(good[held] > 0, 1.0, -1.0)
    tried = np.geomspace(0.25, 20, 200)
    net.temperature = float(min(tried, key=lambda t: np.logaddexp(0, -sign * odds / t).mean())) if len(odds) else 1.0
    return net


@dataclass
class QualityModel:
    words: WordVectors
    network: Network | None
    #: Share of good texts, the score of every text if one class is missing.
    share: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.network is None or not texts:
            return np.full(len(texts), self.share)
        return self.network.chances(np.stack([self.words.pool(text) for text in texts]))


def train(texts: list[str], good: list[int]) -> QualityModel:
    """Fit word vectors and network on texts and whether each is good (1 or 0)."""
    words, labels = learn_words(texts), np.array(good, float)
    both = len(set(good)) == 2 and len(good) > CALIBRATION
    return QualityModel(words, fit_network(np.stack([words.pool(t) for t in texts]), labels) if both else None, float(labels.mean()) if good else 0.5)


def train_on(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) whose quality ``labels`` (doc_id, quality) tell.

    ``sample_texts`` labelled rows at most are drawn by a hash of doc_id, the same ones on every run. Texts
    longer than SAMPLE_CHARS and empty ones are not learnt from. Rows with a null are not used.
    """
    drawn = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("good")).dropna().orderBy(F.xxhash64("_id"), "_id", "good").limit(sample_texts)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text").between(1, SAMPLE_CHARS))
    found = sorted(texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select(F.xxhash64("_id"), "good", "text").limit(2 * sample_texts).collect())
    return train([row.text for row in found], [row.good for row in found])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add score, the chance that a text is good, and predicted, 1 from GOOD on, to every row of ``docs``.

    The whole ``text`` alone decides; a null counts as an empty text, which has a score like any other.
    Columns already called score or predicted are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("score", "predicted")]
    source = docs.select(*[F.col(f"`{c}`") for c in others], F.col("text").cast("string").alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(batch.columns[-1].slice(start, 500).to_pylist()) for start in range(0, len(batch), 500)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())], names=batch.schema.names)

    scored = source.mapInArrow(run, source.withColumn("score", F.lit(0.0)).schema)
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def held_out(doc_id) -> F.Column:
    """Whether a document is kept out of training: by the checksum of its id, a fifth are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def predict_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, learnt from labels of those not held out."""
    out = held_out(F.col("doc_id"))
    model = train_on(docs.where(~out), labels.where(~out))
    return score(docs.select("doc_id", out.alias("held_out"), "text"), model).drop("text")
