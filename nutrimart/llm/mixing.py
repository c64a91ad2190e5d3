"""Mix sources to target weights, choosing documents by hash thresholds instead of sorting them.

Every document draws a fixed ticket from a hash. A source that needs half its words takes the
documents whose ticket lies below a threshold; the threshold is found from word sums by ticket
bucket, looking closer only at the bucket in which the budget runs out. What a long document at
the threshold leaves open is filled by further thresholds over documents that still fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutrimart.llm.word_columns import words
from nutrimart.runtime import shared_dir

#: Source weights, in order of the sources' names and repeating.
WEIGHTS = (1, 2, 3)
#: Most often that a document may be taken.
MAX_COPIES = 3
#: Tickets have TICKET_BITS bits; a histogram splits a bucket by the next BUCKET_BITS of them.
TICKET_BITS, BUCKET_BITS = 60, 12
#: Words of a source's target that may stay open before another threshold is sought, as a share.
TOLERANCE = 0.005


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; zero for null."""
    return F.size(words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share out all words of ``sizes`` (source, source_size) by weight, at most ``max_copies`` times a source's own.

    Sources are weighed in code-point order with null last. If sources i, i + 1, ... in order of
    max_copies * source_size / weight share what the earlier, full ones leave, the level of words
    for each unit of weight is right at the first i whose own limit it doesn't pass. Adds target.
    One row a source passes through a single task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_copies
    order = Window.orderBy("_limit_per_weight", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit_per_weight", limit / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(whole) - full) / rest)
        .withColumn("_level", F.first(F.expr("if(_level <= _limit_per_weight, _level, null)"), ignorenulls=True).over(whole))
        .withColumn("target", F.least(limit.cast("double"), F.col("_level") * F.col("_weight")))
        .drop("_weight", "_limit_per_weight", "_level")
    )


def _threshold(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Ticket limit below which each source's ``docs`` (source, size, ticket) stay within its budget.

    ``budgets`` has (source, open). Returns (source, below, open): open is what the taken documents
    leave. Each round sums sizes by the next ticket bits within the bucket where the budget runs
    out, until that bucket holds one document or the ticket bits end.
    """
    shift = TICKET_BITS - BUCKET_BITS
    found = None
    while True:
        bucket = F.shiftright("ticket", shift)
        if found is None:
            inside = docs
        else:
            at = found.where("in_bucket > 0").select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"))
            inside = docs.join(at, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("ticket", shift + BUCKET_BITS) == F.col("_bucket")), "left_semi")
        sums = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("in_bucket"))
        before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        left = (budgets if found is None else found).select(F.col("source").alias("_source"), "open")
        cut = (
            sums.withColumn("_before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .join(left, F.col("source").eqNullSafe(F.col("_source")))
            .where("_before <= open")
            .groupBy("source")
            .agg(F.max_by(F.struct("bucket", "words", "in_bucket", (F.col("open") - F.col("_before")).alias("open")), "bucket").alias("at"))
            .select("source", "at.*")
            # If even the last bucket fits, nothing runs out: everything up to its end is taken.
            .withColumn("fits", F.col("words") <= F.col("open"))
            .selectExpr("source", "if(fits, bucket + 1, bucket) bucket", "if(fits, 0, in_bucket) in_bucket", "if(fits, open - words, open) open", f"{shift} shift")
        )
        settled = None if found is None else found.where("in_bucket = 0")
        found = (cut if settled is None else cut.unionByName(settled)).checkpoint()
        if shift == 0 or found.where("in_bucket > 1").isEmpty():
            return found.select("source", F.expr("shiftleft(bucket, shift)").alias("below"), "open")
        found = found.withColumn("in_bucket", F.expr("if(in_bucket > 1, in_bucket, 0)"))
        shift -= BUCKET_BITS


def mix(docs: DataFrame, size: Column, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES, tolerance: float = TOLERANCE) -> DataFrame:
    """How often to take each document so that every source's words come near its target.

    ``docs`` needs doc_id and source; ``size`` is a document's size, evaluated once. Returns one row
    per input row: doc_id, source, size, source_size, target (the source's) and copies, 0 to
    ``max_copies``. Every document of a source is taken floor(target / source_size) times, and those
    within a ticket threshold once more. Tickets depend on doc_id and size alone, so reruns agree;
    rows that agree in both are taken alike. Empty documents are never taken more often than the
    whole source. A null source is a source of its own.
    """
    shared_dir(docs.sparkSession)
    ticket = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 64 - TICKET_BITS)
    rows = docs.select("doc_id", "source", size.cast("long").alias("size")).withColumn("ticket", ticket).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = (
        source_targets(sizes, weights, max_copies)
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("open", F.col("target") - F.col("copies") * F.col("source_size"))
        .checkpoint()
    )
    # Every threshold takes at least one document more, so this ends when none fits or nothing is short.
    for turn in count():
        short = plan.where((F.col("open") > tolerance * F.col("target")) & (F.col("open") >= 1))
        needs = short.drop("source_size", "target").withColumnRenamed("source", "_source")
        most = F.lit(float("inf")) if turn == 0 else F.col("open")
        fitting = (
            _with_cuts(rows.join(needs, F.col("source").eqNullSafe(F.col("_source"))), turn, max_copies)
            .where((F.col("size") > 0) & (F.col("size") <= most) & (F.col("copies") < max_copies))
            .select("source", "size", _ticket(turn).alias("ticket"))
        )
        if fitting.isEmpty():
            break
        cuts = _threshold(fitting, short.select("source", "open")).select(F.col("source").alias("_source"), "below", F.col("open").alias("_open"))
        plan = (
            plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn(f"below_{turn}", F.coalesce("below", F.lit(0)))
            .withColumn(f"most_{turn}", most)
            .withColumn("open", F.coalesce("_open", "open"))
            .drop("_source", "below", "_open").checkpoint()
        )
    turns = sum(name.startswith("below_") for name in plan.columns)
    joined = rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    return _with_cuts(joined, turns, max_copies).select("doc_id", "source", "size", "source_size", "target", "copies")


def _ticket(turn: int) -> Column:
    """Later thresholds count tickets from the other end, where documents are not taken yet."""
    return F.col("ticket") if turn == 0 else F.lit((1 << TICKET_BITS) - 1) - F.col("ticket")


def _with_cuts(rows: DataFrame, turns: int, max_copies: int) -> DataFrame:
    """Add a copy for each of the first ``turns`` thresholds that a document is within."""
    for turn in range(turns):
        within = (F.col("copies") < max_copies) & (F.col("size") <= F.col(f"most_{turn}")) & (_ticket(turn) < F.col(f"below_{turn}"))
        rows = rows.withColumn("copies", F.col("copies") + within.cast("int"))
    return rows


def mix_by_words(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document, all in words; taken counts repeats."""
    mixed = mix(docs, word_count(F.col("text").cast("string")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    Rows are matched by doc_id; rows without one, or that repeat one, are decided by their first.
    """
    mixed = mix(docs, word_count(F.col("text").cast("string"))).groupBy("doc_id").agg(F.min("copies").alias("_copies"))
    mixed = mixed.where("_copies > 0").withColumnRenamed("doc_id", "_mixed_id")
    return docs.join(mixed, F.col("doc_id").eqNullSafe(F.col("_mixed_id"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_mixed_id", "_copies", "_copy")
