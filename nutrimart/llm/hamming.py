"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments. If two codes differ in at most ``segments * (radius + 1) - 1``
bits, at least one segment differs in at most ``radius`` bits. So looking up every segment value
within the radius finds all codes up to that distance, and a query is finished once its k-th verified
distance is no larger. Queries that are not finished go on with the next radius.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutrimart.runtime import shared_dir

CODE_BITS = 64
#: Segments of a code; 16 bits each suit 10,000 to some 10 million different codes.
SEGMENTS = 4
NEIGHBOURS = 10


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: bit i is 1 if element i is above zero. Missing elements count as 0."""
    bits = [F.when(F.get(vector, F.lit(i)) > 0, F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i in range(CODE_BITS)]
    code = bits[0]
    for bit in bits[1:]:
        code = code.bitwiseOR(bit)
    return code


def _segments(code: Column, segments: int) -> Column:
    width = CODE_BITS // segments
    return F.array(*[F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit((1 << width) - 1)) for i in range(segments)])


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, segments: int = SEGMENTS) -> DataFrame:
    """The k rows of ``codes`` (id, code) nearest to each row of ``queries`` (id, code), exactly.

    Returns query_id, rank (from 1), id and distance, the number of differing bits; equal distances
    are ordered by id. A query is not its own neighbour, by id. Rows with a null id or code neither
    ask nor answer; repeated rows count once; with fewer than k others all are returned. Equal codes
    are searched once and keep their k + 1 smallest ids, which is all that ties can need.
    """
    if CODE_BITS % segments:
        raise ValueError("segments must divide the code into equal parts")
    width = CODE_BITS // segments
    shared_dir(codes.sparkSession)
    known = codes.select("id", "code").where("id is not null and code is not null").distinct()
    ranked = known.withColumn("_place", F.row_number().over(Window.partitionBy("code", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")))
    stored = (
        ranked.where(F.col("_place") <= k + 1).groupBy("code")
        .agg(F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids")).checkpoint()
    )
    index = stored.select("code", "ids", F.posexplode(_segments(F.col("code"), segments)).alias("segment", "value"))
    asked = queries.select("id", "code").where("id is not null and code is not null").distinct()
    open_codes, found, finished = asked.select(F.col("code").alias("asked")).distinct().checkpoint(), None, None
    for radius in range(width + 1):
        flips = ",".join(str(sum(1 << b for b in bits)) for bits in combinations(range(width), radius))
        looked_up = (
            open_codes.select("asked", F.posexplode(_segments(F.col("asked"), segments)).alias("segment", "_value"))
            .select("asked", "segment", "_value", F.explode(F.split(F.lit(flips), ",").cast("array<bigint>")).alias("_flip"))
            .select("asked", "segment", F.col("_value").bitwiseXOR(F.col("_flip")).alias("value"))
        )
        met = looked_up.join(index, ["segment", "value"]).select("asked", F.bit_count(F.col("asked").bitwiseXOR(F.col("code"))).alias("distance"), "ids")
        if found is not None:
            met = met.unionByName(found.join(open_codes, "asked", "left_semi").select("asked", "distance", F.array("id").alias("ids")))
        # The nearest k + 1 ids: one of them may be the query itself.
        nearest = Window.partitionBy("asked").orderBy("distance", "id")
        found = (
            met.select("asked", "distance", F.explode("ids").alias("id")).distinct()
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1).checkpoint()
        )
        covered = segments * (radius + 1) - 1
        done = found.where((F.col("rank") == k + 1) & (F.col("distance") <= covered)).select("asked") if radius < width else open_codes
        ready = found.join(done, "asked", "left_semi")
        finished = ready if finished is None else finished.unionByName(ready)
        open_codes = open_codes.join(done, "asked", "left_anti").checkpoint()
        if open_codes.isEmpty():
            break
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        asked.select(F.col("id").alias("query_id"), F.col("code").alias("asked"))
        .join(finished.drop("rank"), "asked").where("query_id <> id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = NEIGHBOURS) -> DataFrame:
    """Nearest neighbours, by sign code, of the embeddings whose vec_id is a multiple of ``every``, among all."""
    codes = embeddings.where("embedding is not null").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % every == 0), k).withColumnRenamed("id", "vec_id")
