"""Event-time windows aligned to 1970-01-01 UTC, ``[start, end)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_tumbling(df: DataFrame, time_col: str = "event_time", size: str = "2 minutes") -> DataFrame:
    """Add ``window_start, window_end`` of the one fixed window holding each row's time.

    Rows without a time are dropped.  A time on a boundary opens the new window.
    """
    w = F.window(time_col, size)
    return (
        df.where(F.col(time_col).isNotNull())
        .withColumn("_w", w)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def assign_sliding(
    df: DataFrame, time_col: str = "event_time", size: str = "1 minute", slide: str = "30 seconds"
) -> DataFrame:
    """One row per sliding window holding each row's time (``size / slide`` rows per input row).

    Spark expands the rows with a single ``Expand`` step, so there is no shuffle.
    """
    w = F.window(time_col, size, slide)
    return (
        df.where(F.col(time_col).isNotNull())
        .withColumn("_w", w)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def count_per_window(
    df: DataFrame,
    time_col: str = "event_time",
    size: str = "1 minute",
    slide: str | None = None,
    delay: str | None = None,
) -> DataFrame:
    """Rows per event-time window, ``window_start, window_end, n``.

    With ``delay`` the count runs under a watermark, so a stream in append
    mode emits each window once the watermark has passed its end.
    """
    src = df.where(F.col(time_col).isNotNull())
    if delay:
        src = src.withWatermark(time_col, delay)
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        src.groupBy(w.alias("window"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n")
    )
