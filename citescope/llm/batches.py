"""Arrow batches of texts in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices whose column text holds about `size` bytes; a longer text has one of its own."""
    start, total = 0, 0
    for i, text in enumerate(batch["text"]):
        total += len(text.as_buffer()) if text.is_valid else 0
        if total >= size or i == len(batch) - 1:
            yield batch.slice(start, i + 1 - start)
            start, total = i + 1, 0
