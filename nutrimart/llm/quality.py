"""Rule-based text quality as a ledger: every rule is evaluated once and leaves one bit.

The ledger keeps a document's measurements and the bits of the rules it fails. Policies are masks
over those bits, so a new policy, or the question what dropping a rule would change, needs no text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrimart.llm.word_columns import words

SYMBOLS = r"[#*$%&|<>]+"

#: Name of each rule and when a document fails it. A rule's place is its bit: append, never reorder.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 2 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}
BASE_RULES = ("few_words", "repeated_words")


@dataclass(frozen=True)
class Policy:
    """Reject a document that fails any of ``rules``."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(*self.rules)


def rule_mask(*names: str) -> int:
    return sum(1 << list(RULES).index(name) for name in names)


BASE = Policy("base-1", BASE_RULES)
STANDARD = Policy("standard-1", tuple(RULES))


def _repeated_words() -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are sorted by hash, so equal ones meet; the places of those that have an equal neighbour
    are then put in order, and each adds the words that the one before it has not covered.
    """
    repeated = F.expr(
        "transform(filter(_windows, (w, i) -> w.hash = get(_windows, i - 1).hash or w.hash = get(_windows, i + 1).hash), w -> w.at)"
    )
    return F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(at, seen["end"])).alias("n"), (at + 3).alias("end")),
        lambda seen: seen["n"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of every whole text of ``docs`` (doc_id, text); null counts as empty.

    Words are separated by ASCII white space. n_dup_lines counts lines with a word that equal an
    earlier line. One row per input row.
    """
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"))
    parts = text.withColumn("_words", words(F.col("_text"))).withColumn(
        "_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )
    windows = F.expr(
        "sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),"
        " (w, i) -> struct(xxhash64(w, _words[i + 1], _words[i + 2]) as hash, i as at)))"
    )
    return parts.withColumn("_windows", windows).select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words().alias("n_repeat_words"),
        (F.length("_text") - F.length(F.regexp_replace("_text", "[A-Z]+", ""))).cast("long").alias("n_capitals"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failed``, a long with one bit for each failed rule."""
    failed = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measure(docs).withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each rule of a policy: documents that fail it, and that only it rejects.

    The ledger is first summed by its bits, so what follows has one row for each set of failed rules.
    """
    sums = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    bits = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask(name)).cast("long").alias("bit")) for name in policy.rules]))
    return (
        sums.withColumn("_rule", bits)
        .groupBy(F.col("_rule.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("_rule.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed") == F.col("_rule.bit"), F.col("count")).otherwise(0)).alias("rescued_without"),
        )
    )


def judge(docs: DataFrame, policies: Mapping[str, Policy] | None = None) -> DataFrame:
    """Measurements of every document with base_failed, the base policy's verdict, and kept, the standard one's."""
    chosen = policies or {"base": BASE, "kept": STANDARD}
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(chosen["base"])).alias("base_failed"),
        (passes(chosen["base"]) & passes(chosen["kept"])).alias("kept"),
        "failed",
    )
