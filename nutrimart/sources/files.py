"""Delimited export files on storage, read as numbered lines for the export parser.

Spark's text source splits large files into byte ranges read by different tasks, and it does not
number lines. Lines are numbered here without gathering a file in one task: each row gets its
position within its split from a per-partition increasing id, every split's line count and
first id are aggregated (one small row per split), a running total over the splits of each file
gives the split's first line number, and that small table is joined back to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrimart.functions.columns import blank_missing, col, is_decimal, is_integer_text, split_fields, unquote
from nutrimart.functions.joins import join_small
from nutrimart.sources import feed
from nutrimart.sources.records import read_records


def read_numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files as (feed_file, line_no, line): the file's name, its 1-based line number, the text.

    Lines end at LF, CRLF or CR. Empty lines are kept (the parser skips them).
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("feed_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("path", "block").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n")
    )
    per_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "path", "block", "first_rid", F.coalesce(F.sum("n").over(per_file), F.lit(0)).alias("before")
    )
    numbered = join_small(raw, offsets, on=["path", "block"])
    return numbered.select(
        "feed_file",
        (F.col("rid") - F.col("first_rid") + F.col("before") + F.lit(1)).cast("int").alias("line_no"),
        "line",
    )


def read_delimited(spark: SparkSession, paths) -> DataFrame:
    """Typed rows of tab-separated export files, fields bound by each file's header.

    Missing-value tokens become NULL, junk numbers NULL, and lines with a wrong field count are
    left out (see ``feed.quarantine`` for them).
    """
    return feed.parse_feed(read_numbered_lines(spark, paths))


def read_fields(spark: SparkSession, paths, sep: str = "\t", keep_text: Sequence[str] = ()) -> DataFrame:
    """Every header column of delimited files as text, with missing-value tokens as NULL but in ``keep_text``.

    Values are bound by each file's own header, so files may order their columns differently or lack some;
    columns that only some files have come last. A record with too few fields lacks the last ones. Quoted
    fields may hold separators, doubled quotes and line breaks, and large files are read by many tasks.
    """
    records = read_records(spark, paths, sep)
    fields = F.transform(split_fields(F.col("text"), sep), unquote)
    headers = records.where("first").select("file", fields.alias("header"))
    layouts = headers.groupBy("header").count().orderBy(F.col("count").desc(), "header").collect()
    for layout in layouts:
        if len(set(layout["header"])) < len(layout["header"]):
            raise ValueError(f"column names repeat: {layout['header']}")
    names = list(dict.fromkeys(name for layout in layouts for name in layout["header"]))
    if not names:
        raise ValueError(f"no header in {paths}")
    places = F.array(*[F.array_position("header", F.lit(name)).cast("int") for name in names])
    data = join_small(records.where("not first").select("file", fields.alias("fields")), headers.select("file", places.alias("places")), "file")

    def value(i: int, name: str) -> Column:
        place = F.col("places")[i]
        text = F.when(place > 0, F.try_element_at("fields", place))
        return (text if name in keep_text else blank_missing(text)).alias(name)

    return data.select(*[value(i, name) for i, name in enumerate(names)])


def profile_fields(fields: DataFrame) -> DataFrame:
    """Type and coverage of text columns, in one pass over all values.

    One row per column: ordinal, column_name, inferred_type, n_rows, n_present and coverage (NULL
    without rows). A column is bigint if every present value is a 64-bit whole number, double if every
    one is a decimal number or an infinity, and string otherwise or without any value.
    """
    counts = [F.count(F.lit(1)).alias("n_rows")]
    for i, name in enumerate(fields.columns):
        c = col(name)
        number = is_decimal(c) | c.rlike(r"^[+-]?(?:inf|INF|Infinity)\z")
        counts += [
            F.count(c).alias(f"present{i}"),
            F.count_if(is_integer_text(c) & c.try_cast("bigint").isNotNull()).alias(f"whole{i}"),
            F.count_if(number).alias(f"number{i}"),
        ]
    columns = [
        F.struct(
            F.lit(i).alias("ordinal"), F.lit(name).alias("column_name"),
            F.col(f"present{i}").alias("n_present"), F.col(f"whole{i}").alias("whole"), F.col(f"number{i}").alias("number"),
        )
        for i, name in enumerate(fields.columns)
    ]
    kind = (
        F.when(F.col("c.n_present") == 0, "string")
        .when(F.col("c.whole") == F.col("c.n_present"), "bigint")
        .when(F.col("c.number") == F.col("c.n_present"), "double")
        .otherwise("string")
    )
    return fields.agg(*counts).select("n_rows", F.explode(F.array(*columns)).alias("c")).select(
        "c.ordinal", "c.column_name", kind.alias("inferred_type"), "n_rows", "c.n_present",
        F.when(F.col("n_rows") > 0, F.col("c.n_present") / F.col("n_rows")).alias("coverage"),
    )


def with_types(fields: DataFrame, text: Sequence[str] = ()) -> DataFrame:
    """Text columns cast to the type that all their values fit; those in ``text`` stay text."""
    types = {r["column_name"]: r["inferred_type"] for r in profile_fields(fields).collect()} | dict.fromkeys(text, "string")
    return fields.select(*[col(c).try_cast(types[c]).alias(c) for c in fields.columns])


def read_typed(spark: SparkSession, paths, sep: str = "\t") -> DataFrame:
    """Every header column of delimited files with the type that all its values fit."""
    return with_types(read_fields(spark, paths, sep))


def profile_export(spark: SparkSession, paths, sep: str = "\t") -> DataFrame:
    """Inferred type and coverage of every header column of delimited files."""
    return profile_fields(read_fields(spark, paths, sep))
