"""Bounded runs: drain a stream's available input, then stop.

``availableNow`` processes every input present at start, in as many
micro-batches as the source's intake limits ask for, then runs the
watermark-only batch that evicts closed state, and stops.  The checkpoint
is kept, so a later run resumes where this one ended.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamFailed(RuntimeError):
    """A bounded run ended with an error or did not finish in time."""


def drain(writer: DataStreamWriter, timeout_seconds: float | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has drained its input."""
    query = writer.trigger(availableNow=True).start()
    return await_drained(query, timeout_seconds)


def await_drained(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a bounded query to stop; raise if it failed or is still running after the timeout."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise StreamFailed(f"stream {query.name or query.id} did not drain in {timeout_seconds} s")
    err = query.exception()
    if err is not None:
        raise StreamFailed(str(err))
    return query
