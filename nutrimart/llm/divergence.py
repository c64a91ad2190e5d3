"""How far each source's use of words is from the other sources of its language, by run-length columns.

Every source of a language is a column of term counts over one vocabulary. Terms with the same counts
everywhere are interchangeable, so the vocabulary is reordered to bring them together and each column is
stored as runs of equal counts. To compare two columns, their run boundaries are laid over each other: the
difference is computed once for each piece between boundaries and multiplied by the piece's length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutrimart.functions.joins import join_small
from nutrimart.runtime import shared_dir

#: Documents of a language that a term must stand in to be compared.
MIN_DOCS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Rates are whole numbers of this many parts.
SCALE = 1_000_000_000
#: Terms compared by one task; a larger vocabulary is split.
BLOCK_TERMS = 50_000
#: Different (source, term) entries that a task counts before it passes them on.
ENTRIES = 400_000
#: Bytes of a text as they count for terms: ASCII letters in lower case, other ASCII as gaps, the rest as it is.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters of a UTF-8 text, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def _tallies(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each (lang, source, term), added up by task as far as memory allows."""
    names = ["lang", "source", "term", "n", "docs"]

    def emit(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, within) in found.items():
            n = len(times)
            columns = [pa.repeat(lang, n), pa.repeat(source, n), pa.array(times.keys(), pa.binary()).cast(pa.string()), pa.array(times.values(), pa.int64()), pa.array([within[t] for t in times], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        entries = 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                times, within = found.setdefault((lang, source), (Counter(), Counter()))
                words, before = terms(text.as_py()), len(times)
                times.update(words)
                within.update(set(words))
                entries += len(times) - before
                if entries > ENTRIES:
                    yield from emit(found)
                    found, entries = {}, 0
        yield from emit(found)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(run, "lang string, source string, term string, n long, docs long")


def rates(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Smoothed rate of each count among ``total`` occurrences, exact whatever the size of the counts."""
    values, place = np.unique(counts, return_inverse=True)
    return np.array([1 + SCALE * (int(n) + 2) // (total + 2 * vocabulary) for n in values], np.int64)[place]


def differences(counts: np.ndarray, lengths: np.ndarray, totals: list[int], vocabulary: int) -> np.ndarray:
    """Summed difference of every pair of columns of ``counts`` (one row for each run of equal rows)."""
    n = counts.shape[1]
    # The column with the fewest different counts leads the order: its runs are the longest.
    order = np.lexsort(counts[:, sorted(range(n), key=lambda c: -len(np.unique(counts[:, c])))].T) if n else []
    counts, ends = counts[order], np.cumsum(lengths[order])
    columns = []
    for c in range(n):
        starts = np.flatnonzero(np.concatenate([[True], counts[1:, c] != counts[:-1, c]]))
        columns.append((starts, rates(counts[starts, c], totals[c], vocabulary)))
    found = np.zeros((n, n), np.int64)
    for a in range(n):
        for b in range(a):
            pieces = np.union1d(columns[a][0], columns[b][0])
            p, q = (rate[np.searchsorted(starts, pieces, "right") - 1] for starts, rate in (columns[a], columns[b]))
            length = np.diff(np.concatenate([[0], ends[np.append(pieces[1:], len(ends)) - 1]]))
            found[a, b] = found[b, a] = int(((p - q) ** 2 // (p + q) * length).sum())
    return found


def _compare(runs: pa.Table, groups: pa.Table) -> pa.Table:
    """Differences between all sources of one language over one block of its vocabulary."""
    sources = groups["source"].combine_chunks()
    n, height = len(sources), len(runs)
    counts = np.zeros((height, n), np.int64)
    if height:
        lists = runs["counts"].combine_chunks()
        rows, entries = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
        counts[rows, pc.index_in(entries.field("source"), sources).to_numpy()] = entries.field("n").to_numpy()
        found = differences(counts, runs["length"].to_numpy(), groups["total"].to_pylist(), groups["vocabulary"][0].as_py())
    else:
        found = np.zeros((n, n), np.int64)
    own, other = np.nonzero(~np.eye(n, dtype=bool))
    lang = pa.repeat(groups["lang"][0] if n else pa.scalar("", pa.string()), len(own))
    return pa.table([lang, sources.take(pa.array(own)), sources.take(pa.array(other)), pa.array(found[own, other])], ["lang", "source", "item", "value"])


def _rate(count: Column, total: Column) -> Column:
    whole = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", whole, (total + 2 * F.col("vocabulary")).cast("decimal(20,0)")) + 1


def audit(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every (lang, source) of ``docs`` (text, lang, source) with the other sources and its language.

    The rate of a term in a source is p = 1 + floor(SCALE * (count + 2) / (N + 2V)), with N occurrences of
    the V terms that stand in ``min_docs`` documents of the language or more. Two rates differ by
    floor((p - q)^2 / (p + q)). Returns lang, source, part, item, value and rank. Part ``pair`` has a row for
    each other source of the language, with the difference summed over all terms. Part ``term`` has the
    ``top_terms`` terms that the source uses more than its language does. Larger values come first, ties
    by item.

    Nulls count as empty strings; a repeated row counts each time. A source without terms is compared like
    any other, and values are 0 in a language without terms. Other columns are ignored. The result has
    a row for each pair of sources, so sources should be sites or collections, not single pages.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = _tallies(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = (
        counted.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .where(F.col("docs") >= min_docs).drop("docs").checkpoint()
    )
    entries = kept.select("lang", "term", "in_lang", F.inline("counts"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("in_lang").alias("lang_total"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(entries.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left").na.fill(0).checkpoint()
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.col("vocabulary") / BLOCK_TERMS)).cast("int")
    runs = (
        join_small(kept.groupBy("lang", "counts").agg(F.count("*").alias("length")), languages.select("lang", blocks.alias("blocks")), "lang")
        .withColumn("block", F.expr("pmod(xxhash64(counts), blocks)").cast("int")).drop("blocks")
    )
    spread = groups.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pairs = (
        runs.groupBy("lang", "block").cogroup(spread.groupBy("lang", "block"))
        .applyInArrow(_compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    p, q = F.col("p"), F.col("q")
    ahead = (
        join_small(entries, groups, ["lang", "source"])
        .withColumns({"p": _rate(F.col("n"), F.col("total")), "q": _rate(F.col("in_lang"), F.col("lang_total"))}).where(p > q)
        .select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
        .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair")).select(columns).unionByName(ahead.withColumn("part", F.lit("term")).select(columns))
