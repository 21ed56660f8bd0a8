"""Record batches of a bounded number of rows, so that tasks hold few results at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
