"""Reading sorted Arrow batches group by group."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], *names: str, most: int | None = None) -> Iterator[list[dict]]:
    """Rows of sorted batches, one list for each run of equal values in ``names``.

    A run of more than ``most`` rows comes in several lists.
    """
    run: list[dict] = []
    last = None
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            for row in batch.slice(start, 500).to_pylist():
                key = [row[n] for n in names]
                if run and (key != last or len(run) == most):
                    yield run
                    run = []
                last = key
                run.append(row)
    if run:
        yield run
