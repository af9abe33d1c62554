"""Texts of Arrow batches as one array of UTF-8 bytes, so that numpy can work on many at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once per task; a longer single text is handled alone.
STEP_BYTES = 2_000_000


def text_bytes(batch: pa.RecordBatch, column: int, step: int = STEP_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batch with their texts' bytes and the places where each text starts and ends.

    A null text counts as empty. The starts array has one entry more than the slice has rows.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + step, "right")) - 1)
        end = min(end, len(texts))
        yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end
