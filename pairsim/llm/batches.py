"""Working through Arrow batches in small steps."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa

from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as split texts take many times their size."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
