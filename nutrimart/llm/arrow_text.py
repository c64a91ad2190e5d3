"""Views of Arrow string columns as raw UTF-8 bytes, for steps that work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_runs(column: pa.Array, run_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of about ``run_bytes`` bytes together.

    Yields (first row, end row, bytes, offsets); text i of the run is
    ``bytes[offsets[i]:offsets[i + 1]]``. A null counts as an empty text. A text longer than
    ``run_bytes`` forms a run of its own, so memory is bound by the longest text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + run_bytes, side="right")) - 1
        end = min(len(column), max(end, start + 1))
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end
