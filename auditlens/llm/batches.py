"""Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows and about ``size`` bytes, so that what is made of one stays small.

    A single row may be larger.
    """
    for batch in batches:
        waiting = [batch.slice(at, rows) for at in range(0, batch.num_rows, rows)][::-1]
        while waiting:
            part = waiting.pop()
            if part.num_rows > 1 and part.nbytes > size:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def with_columns(batch: pa.RecordBatch, drop: set[str], **columns: pa.Array) -> pa.RecordBatch:
    """The batch without the columns in ``drop``, and with new ones at the end."""
    kept = [name for name in batch.schema.names if name not in drop and name not in columns]
    arrays = [batch.column(batch.schema.get_field_index(name)) for name in kept]
    return pa.RecordBatch.from_arrays([*arrays, *columns.values()], [*kept, *columns])
