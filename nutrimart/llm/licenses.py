"""Find license notices in texts by diagonal voting.

All overlapping word pairs of a text are joined to the places of the same pairs in short notice
templates. A pair at word i that matches template place j votes for diagonal i - j: where the notice
would start. A notice quoted word for word collects all its votes on one diagonal; dropped or added
words move the rest to a neighbouring one, so neighbouring diagonals are merged before the matched
span is verified against the template's length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrimart.llm.word_columns import words

#: What separates words in lower-cased text: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that must stand word for word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Longer notices, of which a part may be missing or changed, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    # What the usual short wordings of each license share.
    "under the mit license": "mit",
    "apache license version 2 0": "apache",
    "under the apache license": "apache",
    "bsd 3 clause": "bsd",
    "bsd 2 clause": "bsd",
    "under the bsd license": "bsd",
    "mozilla public license": "mpl",
    "gnu general public license": "gpl",
    "creative commons attribution": "cc-by",
}
#: Words by which a diagonal may move at once within one notice, and in all, as a share of its word pairs.
DRIFT, DRIFT_SHARE = 2, 0.2
#: Share of a notice's word pairs that must be found.
FOUND_SHARE = 0.8


def template_places(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """One row for each word pair of each template: its words, its place, the template and its number of pairs."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            parts = text.split()
            if len(parts) < 2:
                raise ValueError(f"a template needs two words or more: {text!r}")
            rows += [(first, second, place, text, label, exact, len(parts) - 1) for place, (first, second) in enumerate(zip(parts, parts[1:]))]
    schema = "first string, second string, place int, template string, label string, exact boolean, n_pairs int"
    return spark.createDataFrame(rows, schema)


def find_notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Notices in every whole text of ``docs`` (doc_id, text), matched in lower case.

    Returns one row per input row: doc_id, n_words and notices, an array of (label, exact, start,
    share): where a notice starts, in words from 0, and which share of its word pairs was found. A
    null text counts as empty. Rows that repeat doc_id and text get the same result. The templates
    are a few hundred word pairs, whatever the input, and are broadcast.
    """
    places = template_places(docs.sparkSession, phrases, notices)
    split = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        words(F.lower("text"), SEPARATORS).alias("words"),
    )
    # Place 0 stands for the document itself, so that one without a match keeps its row.
    both = F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("first"), F.col("words").alias("second"))
    pairs = split.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.posexplode(both).alias("at", "pair"))
    places = places.select(F.xxhash64("first", "second").alias("pair_hash"), F.struct("first", "second").alias("words"), "template", "label", "exact", "n_pairs", "place")
    votes = (
        pairs.withColumn("pair_hash", F.xxhash64("pair.first", "pair.second"))
        .join(F.broadcast(places), "pair_hash", "left")
        .where("template is null or (pair.first = words.first and pair.second = words.second)")
        .where("at = 0 or template is not null")
        .groupBy("doc_id", "text_hash", "n_words", "template", "label", "exact", "n_pairs", (F.col("at") - 1 - F.col("place")).alias("diagonal"), "place")
        .agg(F.count("*").alias("copies"))
    )
    notice = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal", "place")
    apart = F.col("diagonal") - F.lag("diagonal").over(notice) > F.when(F.col("exact"), 0).otherwise(DRIFT)
    spans = (
        votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(notice))
        .groupBy("doc_id", "text_hash", "n_words", "template", "label", "exact", "n_pairs", "span")
        .agg(
            F.min("diagonal").alias("start"), F.count_distinct("place").alias("found"), F.max("copies").alias("copies"),
            # The span found is as much longer or shorter than the template as its diagonals lie apart.
            (F.max("diagonal") - F.min("diagonal")).alias("moved"),
        )
        .withColumn("share", F.col("found") / F.col("n_pairs"))
    )
    good = (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(FOUND_SHARE)) & (F.col("moved") <= F.greatest(F.lit(1), F.col("n_pairs") * DRIFT_SHARE))
    found = F.when(good, F.struct("label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"), "share"))
    whole = F.max(F.when(F.col("template").isNull(), F.col("copies")))
    return (
        spans.groupBy("doc_id", "text_hash", "n_words")
        .agg(F.sort_array(F.collect_list(found)).alias("notices"), whole.alias("copies"))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "notices", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .drop("copy")
    )


def label_documents(docs: DataFrame) -> DataFrame:
    """License labels of every document.

    n_base, first_word, last_word and base_labels tell of the exact phrases; labels has those of the
    longer notices too. score is the largest share found of any notice, 0 without one.
    """
    base = F.filter("notices", lambda n: n["exact"])

    def joined(notices) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform("base", lambda n: n["start"])
    return find_notices(docs).withColumn("base", base).select(
        "doc_id", "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined("base").alias("base_labels"),
        joined("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
