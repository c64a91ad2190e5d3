"""Records of delimited text files whose quoted fields may hold line breaks, read by many tasks.

A task reads a range of a file's lines, and whether its first line continues a quoted field depends on all
text before it. So every range first tells how it ends in either case: with a quoted field open or not.
Following these answers from range to range shows where each one starts, and a second reading
cuts it into records. Only the pieces of records that cross a border between ranges are put together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What a piece of text is: a record, the end of one begun in an earlier range, the beginning of one, or a part between.
WHOLE, END, BEGIN, MIDDLE = range(4)


def _opens(sep: str) -> re.Pattern:
    """Matches a line, begun outside quotes, that leaves a quoted field open."""
    s = re.escape(sep)
    quoted = r'"[^"]*+(?:""[^"]*+)*+'
    return re.compile(rf'(?:(?:{quoted}"[^{s}]*+|[^"{s}][^{s}]*+|){s})*+{quoted}\Z')


def _ranges(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    """The lines of a batch (file, block, line) by range."""
    file, block = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    cuts = [0, *(np.flatnonzero((file[1:] != file[:-1]) | (block[1:] != block[:-1])) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield (int(file[start]), int(block[start])), batch.column(2).slice(start, end - start)


def _endings(sep: str):
    """For each range, whether a quoted field is open at its end if none (or if one) is at its start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opens, current, state = _opens(sep), None, (False, True)

        def answer() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"file": current[0], "block": current[1], "outside": state[0], "inside": state[1]}])

        for batch in batches:
            for key, lines in _ranges(batch):
                if key != current:
                    if current:
                        yield answer()
                    current, state = key, (False, True)
                for line in lines.filter(pc.match_substring(lines, '"')).to_pylist():
                    state = tuple(opens.match('"' + line if inside else line) is not None for inside in state)
        if current:
            yield answer()

    return run


def _pieces(sep: str, inside: set[tuple[int, int]]):
    """Cut ranges into records; ``inside`` has the ranges that start within a quoted field."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opens, current, open_lines, kind, first = _opens(sep), None, [], WHOLE, False
        names = ["file", "block", "kind", "first", "text"]

        def out(texts, kind=WHOLE, first=False) -> pa.RecordBatch:
            n = len(texts)
            flags = np.zeros(n, bool)
            flags[:1] = first
            return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(x, t), n) for x, t in ((current[0], pa.int64()), (current[1], pa.int64()), (kind, pa.int32()))] + [pa.array(flags), pa.array(texts, pa.string())], names)

        for batch in batches:
            for key, lines in _ranges(batch):
                if key != current:
                    if open_lines:
                        yield out(["\n".join(open_lines)], MIDDLE if kind == END else BEGIN, first)
                    current, open_lines, first = key, [], key[1] == 0
                    continues = key in inside
                    kind = END if continues else WHOLE
                else:
                    continues = bool(open_lines)
                quoted = pc.match_substring(lines, '"')
                if not continues and not any(opens.match(line) for line in lines.filter(quoted).to_pylist()):
                    # The usual case: no field goes beyond its line.
                    lines = lines.filter(pc.invert(pc.match_substring_regex(lines, r"^\r?$")))
                    if len(lines):
                        yield out(lines, first=first)
                        first = False
                    continue
                records = []
                for line, has_quote in zip(lines.to_pylist(), quoted.to_pylist()):
                    still = (opens.match('"' + line if continues else line) is not None) if has_quote else continues
                    if still or continues:
                        open_lines.append(line)
                    elif line.rstrip("\r"):
                        records.append(line)
                    if continues and not still:
                        text, open_lines = "\n".join(open_lines), []
                        if kind == END:
                            yield out([text], END)
                        else:
                            records.append(text)
                        kind = WHOLE
                    continues = still
                if records:
                    yield out(records, first=first)
                    first = False
        if open_lines:
            yield out(["\n".join(open_lines)], MIDDLE if kind == END else BEGIN, first)

    return run


def _assemble(pieces: pd.DataFrame) -> pd.DataFrame:
    """Put together the records of one file that cross borders between ranges."""
    records, parts, first = [], [], False
    # In one range, the end of an earlier record comes before the beginning of the next.
    for piece in pieces.sort_values(["block", "kind"]).itertuples():
        if piece.kind == BEGIN:
            parts, first = [], piece.first
        parts.append(piece.text)
        if piece.kind == END:
            records.append((piece.file, first, "\n".join(parts)))
            parts = []
    if parts:
        records.append((pieces["file"].iloc[0], first, "\n".join(parts)))
    return pd.DataFrame(records, columns=["file", "first", "text"])


def read_records(spark: SparkSession, paths, sep: str = "\t") -> DataFrame:
    """Records of delimited files: file (an id), first (whether it is the file's header) and text.

    A field that begins with a double quote ends at the next one that isn't doubled and may hold separators
    and line breaks. Lines end with LF or CRLF; blank ones between records are left out. A quote that is
    never closed takes the rest of its file into its record.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    endings = lines.mapInArrow(_endings(sep), "file long, block long, outside boolean, inside boolean")
    # One row of four small values for each range, a few dozen bytes for each 128 MB read.
    inside, state, file = set(), False, None
    for row in sorted(map(tuple, endings.collect())):
        if row[0] != file:
            file, state = row[0], False
        if state:
            inside.add(row[:2])
        state = row[3] if state else row[2]
    pieces = lines.mapInArrow(_pieces(sep, inside), "file long, block long, kind int, first boolean, text string")
    whole = pieces.where(F.col("kind") == WHOLE).select("file", "first", "text")
    if inside:
        crossing = pieces.where(F.col("kind") != WHOLE).groupBy("file").applyInPandas(_assemble, "file long, first boolean, text string")
        whole = whole.unionByName(crossing)
    else:
        # A quoted field can still be open where a file ends.
        whole = pieces.select("file", "first", "text")
    return whole.withColumn("text", F.regexp_replace("text", r"\r\z", ""))
