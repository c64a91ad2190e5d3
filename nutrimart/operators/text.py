"""Word counting over lines of text.

The plain rules follow a classic word count: a line splits at every single space, empty tokens
are kept and words compare exactly. The case-folded rules normalise Unicode (NFC), lower-case,
split on runs of white space and drop empty tokens. Counting is a grouped count that Spark
combines map-side, so even the most frequent token (often the empty one) is reduced before the
shuffle.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrimart.functions.columns import casefold_nfc, strip_cr
from nutrimart.runtime import shared_dir


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files as one row per line (value), with the file each line came from (source_file).

    The reader ends lines at LF, CRLF or CR, so no carriage return is left on a value.
    """
    return spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("source_file"), F.col("value")
    )


def clean_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines with one trailing carriage return removed and nothing else changed."""
    return df.withColumn(value_col, strip_cr(F.col(value_col)))


def split_words(value) -> "F.Column":
    """Plain tokens of a line: split at every single space, keeping empty tokens."""
    return F.split(strip_cr(value), " ", -1)


def casefolded_words(value) -> "F.Column":
    """Case-folded tokens of a line: NFC, lower case, split on white space runs, empties dropped."""
    return F.filter(F.split(casefold_nfc(value), r"\s+", -1), lambda w: w != F.lit(""))


def tokenize(df: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per plain token: the line id, its 0-based position, and the word."""
    return df.select(
        F.col(id_col), F.posexplode(split_words(F.col(value_col))).alias("position", "word")
    ).select(id_col, F.col("position").cast("int").alias("position"), "word")


def count_words(tokens: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each distinct word (optionally per extra keys): word, count."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, value_col: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Plain word count of a table of lines, optionally per extra keys (such as a language)."""
    words = lines.select(*by, F.explode(split_words(F.col(value_col))).alias("word"))
    return count_words(words, by)


def word_count_files(spark: SparkSession, paths) -> DataFrame:
    """Plain word count of a set of text files: word, count."""
    return word_count(read_lines(spark, paths))


def token_totals(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: n_lines, n_tokens, n_distinct, n_empty_tokens under the plain rules.

    Every line has exactly one token at position 0, so lines are counted along with the words.
    """
    tokens = lines.select(F.posexplode(split_words(F.col(value_col))).alias("position", "word"))
    per_word = tokens.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("position") == 0).alias("starts")
    )
    return per_word.agg(
        F.sum("starts").cast("bigint").alias("n_lines"),
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("word") == "", F.col("n"))), F.lit(0)).cast("bigint").alias(
            "n_empty_tokens"
        ),
    )


def casefolded_word_count(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Case-folded word count: word, count, n_lines (lines holding the word at least once).

    Counted first per (line, word) and then per word; both steps combine map-side, so a word
    found in most lines is never gathered line by line in one task.
    """
    per_line = (
        lines.select(F.col(id_col).alias("line"), F.explode(casefolded_words(F.col(value_col))).alias("word"))
        .groupBy("line", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_line.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).cast("bigint").alias("n_lines")
    )


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties broken by the word: rank, word, count."""
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).alias("rank"), "word", "count")


def approx_frequent_words(
    tokens: DataFrame, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Frequent words in bounded memory with a guaranteed count error.

    Each partition keeps a Misra-Gries summary of ceil(1/error) counters; summing the partition
    summaries undercounts any word by at most error * N (N = all tokens). Adding error * N back
    gives est_count with true <= est_count <= true + error * N. A word is reported when est_count
    reaches support * N, so every word at support appears and none below (support - error) * N.

    The tokens are read once: each partition also reports its token count, and the summaries
    (at most ceil(1/error) rows per partition) are checkpointed before N is taken from them.
    """
    capacity = math.ceil(1 / error)
    shared_dir(tokens.sparkSession)

    def misra_gries(batches):
        # Frequent-item summary of one partition's tokens. Each kept count undercounts its word by
        # at most n / (capacity + 1) for the partition's n tokens; memory stays within capacity
        # counters plus one input batch. The partition's n is reported under a NULL word.
        # Nested so that it ships to executors by value.
        summary = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            merged = summary.add(pdf["word"].value_counts(), fill_value=0).astype("int64")
            if len(merged) > capacity:
                cut = merged.nlargest(capacity + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            summary = merged
        words = list(summary.index.astype(object)) + [None]
        yield pd.DataFrame({"word": words, "count": list(summary.values.astype("int64")) + [n]})

    summaries = (
        tokens.select("word")
        .mapInPandas(misra_gries, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("c"))
        .checkpoint(eager=True)
    )
    total = summaries.filter(F.col("word").isNull()).select("c").first()
    n_tokens = int(total["c"]) if total is not None and total["c"] is not None else 0
    slack = math.floor(n_tokens * error)
    return summaries.filter(F.col("word").isNotNull()).select(
        "word", (F.col("c") + F.lit(slack)).cast("bigint").alias("est_count")
    ).filter(F.col("est_count") >= F.lit(n_tokens * support))


def lines_per_file(lines: DataFrame, file_col: str = "source_file", value_col: str = "value",
                   line_no_col: str = "line_no") -> DataFrame:
    """Per file: n_lines, n_empty, n_blank (white space only), n_chars (code points), max_line_no."""
    v = strip_cr(F.col(value_col))
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(v == "").cast("bigint").alias("n_empty"),
        F.count_if((v != "") & v.rlike(r"^\s+\z")).cast("bigint").alias("n_blank"),
        F.coalesce(F.sum(F.char_length(v)), F.lit(0)).cast("bigint").alias("n_chars"),
        F.max(line_no_col).cast("int").alias("max_line_no"),
    )
