"""Hard negatives for contrastive training, by a secondary-sort shuffle.

A hard negative of an anchor and one of its positives has another label but a score not far below the
positive's. Anchors and rows are scored block against block. What may matter is packed into keys (anchor,
descending score, positives first, id) and shuffled so that each anchor's keys arrive sorted. One pass over
them opens a window at each positive and gives it the next negatives that fit, so no anchor is ever held
in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutrimart.runtime import shared_dir

POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of the positive's score.
LOWEST, HIGHEST = 30, 90
#: Rows and anchors that are scored against each other by one task.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 2048
#: Anchors scored at a time within a task.
SLICE = 256


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """(ids, labels, vectors) of a block in order of ids, one row for each id, and the table in that order.

    Short vectors are filled up with zeros. Of rows with one id, the smallest label and vector counts.
    """
    rows = sorted(zip(table["id"].to_pylist(), table["label"].to_pylist(), table["vector"].to_pylist(), range(len(table)))) if pc.count_distinct(table["id"]).as_py() < len(table) else None
    if rows is None:
        table = table.sort_by("id")
    else:
        table = table.take([row[3] for i, row in enumerate(rows) if i == 0 or rows[i - 1][0] != row[0]])
    lists = table["vector"].combine_chunks()
    sizes, values = pc.list_value_length(lists).to_numpy(), lists.flatten().to_numpy()
    vectors = np.zeros((len(table), int(sizes.max(initial=0))), np.int64)
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = values
    return table["id"].to_numpy(), table["label"].to_numpy(), vectors, table


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1) < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return (a.astype(object) @ b.astype(object).T).astype(np.int64)


def _meet(rows: DataFrame, anchors: DataFrame, score, schema: str) -> DataFrame:
    """Apply ``score`` to every block of anchors together with every block of rows."""
    across, down = (max(1, -(-table.count() // size)) for table, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("across", number(across)).withColumn("down", every(down))
    anchors = anchors.withColumn("down", number(down)).withColumn("across", every(across))
    return anchors.groupBy("across", "down").cogroup(rows.groupBy("across", "down")).applyInArrow(score, schema)


def _nearest_alike(count: int):
    """Best ``count`` rows of a block that share an anchor's label."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(rows):
            (ids, labels, vectors, _), (row_ids, row_labels, row_vectors, _) = _block(anchors), _block(rows)
            for label in np.unique(labels):
                alike, group = np.flatnonzero(row_labels == label), np.flatnonzero(labels == label)
                for start in range(0, len(group), SLICE):
                    part = group[start : start + SLICE]
                    all_scores = scores(vectors[part], row_vectors[alike])
                    best = np.argsort(-all_scores, axis=1, kind="stable")[:, : count + 1]
                    for anchor, places, line in zip(ids[part].tolist(), best, all_scores):
                        found += [(anchor, other, value) for other, value in zip(row_ids[alike[places]].tolist(), line[places].tolist()) if other != anchor][:count]
        return pa.table([pa.array(column, pa.int64()) for column in list(zip(*found)) or [[]] * 3], ["anchor", "id", "score"])

    return run


def _within_windows(count: int, lowest: int, highest: int):
    """First ``count`` rows of a block with another label in the window of each of an anchor's positives."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        parts = [np.zeros((3, 0), np.int64)]
        if len(anchors) and len(rows):
            (ids, labels, vectors, table), (row_ids, row_labels, row_vectors, _) = _block(anchors), _block(rows)
            positive_scores = table["positive_scores"].to_pylist()
            for start in range(0, len(ids), SLICE):
                all_scores = scores(vectors[start : start + SLICE], row_vectors)
                for at, line in enumerate(all_scores, start):
                    windows = [(-(-lowest * s // 100), highest * s // 100) for s in positive_scores[at] if s >= 0]
                    if not windows:
                        continue
                    fits = np.flatnonzero((row_labels != labels[at]) & (line >= min(low for low, _ in windows)) & (line <= max(high for _, high in windows)))
                    fits = fits[np.argsort(-line[fits], kind="stable")]
                    chosen, falling = np.zeros(len(fits), bool), -line[fits]
                    for low, high in windows:
                        first = int(np.searchsorted(falling, -high, "left"))
                        chosen[first : min(first + count, int(np.searchsorted(falling, -low, "right")))] = True
                    fits = fits[chosen]
                    parts.append(np.stack([np.full(len(fits), ids[at]), row_ids[fits], line[fits]]))
        return pa.table([pa.array(column) for column in np.concatenate(parts, axis=1)], ["anchor", "id", "score"])

    return run


def stream_negatives(keys: Iterable[tuple[int, int, int, int]], count: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST) -> Iterator[tuple]:
    """Negatives from sorted keys (anchor, -score, 0 for a positive or 1, id).

    Yields (anchor, positive, rank, negative, positive score, negative score). Only the open windows of one
    anchor are kept: a positive opens one, which closes when it is full or the scores have fallen below it.
    """
    current, windows = None, []
    for anchor, falling, negative, row in keys:
        if anchor != current:
            current, windows = anchor, []
        score = -falling
        if not negative:
            windows.append([row, score, 0])
            continue
        windows = [w for w in windows if w[2] < count and 100 * score >= lowest * w[1]]
        for window in windows:
            if 100 * score <= highest * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], score


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Hard negatives of every anchor, for each of its ``positives`` best rows of the same label.

    Both tables need id (long), label (long) and vector (array of long); a score is an inner product and must
    fit into 64 bits. Higher scores come first, ties by id. For each positive the first ``negatives`` rows of
    other labels are returned that score ``lowest`` to ``highest`` percent of it: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score. A positive with a negative score has none.

    Rows with a null in any of the three columns take no part, an id that repeats counts once, and an anchor
    is no positive of its own. Every anchor is scored against every row, in blocks of bounded size; only the
    rows that a block contributes to a window leave it.
    """
    shared_dir(rows.sparkSession)
    rows, anchors = (t.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).dropna().where("not exists(vector, x -> x is null)") for t in (rows, anchors))
    alike = _meet(rows, anchors, _nearest_alike(positives), "anchor long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.col("score").desc(), "id"))
    best = alike.withColumn("place", place).where(F.col("place") <= positives).groupBy("anchor").agg(F.collect_list(F.struct((-F.col("score")).alias("falling"), "id")).alias("best")).checkpoint()
    asking = anchors.join(best.select(F.col("anchor").alias("id"), F.transform("best", lambda b: -b["falling"]).alias("positive_scores")), "id")
    others = _meet(rows, asking, _within_windows(negatives, lowest, highest), "anchor long, id long, score long")
    keys = best.select("anchor", F.inline("best")).selectExpr("anchor", "falling", "0 negative", "id").union(others.selectExpr("anchor", "-score", "1", "id"))
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shuffled = keys.rdd.map(lambda key: (tuple(key), None)).repartitionAndSortWithinPartitions(parts, lambda key: hash(key[0]))
    found = shuffled.mapPartitions(lambda part: stream_negatives((key for key, _ in part), negatives, lowest, highest))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame(found, schema, verifySchema=False)


def mine_embeddings(embeddings: DataFrame, every: int = 100, moved: int = 7, labels: int = 10, scale: int = 256) -> DataFrame:
    """Hard negatives for the rows of ``embeddings`` (vec_id, embedding, label) whose vec_id is divisible by ``every``.

    Components are scaled by ``scale`` and rounded down, so that scores are exact. Where vec_id is divisible by
    ``moved``, the label is moved on by one of ``labels``: deliberate noise, so that negatives are not just
    the rows of other clusters. Rows without a label or with a missing or infinite component are left out.
    """
    usable = "label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    label = F.when(F.col("vec_id") % moved == 0, (F.col("label") + 1) % labels).otherwise(F.col("label"))
    rows = embeddings.where(usable).select(
        F.col("vec_id").alias("id"), label.cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )
    return mine(rows, rows.where(F.col("id") % every == 0))
