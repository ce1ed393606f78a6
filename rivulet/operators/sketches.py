"""Approximate aggregates with stated error and bounded memory.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Greenwald-Khanna summaries (``percentile_approx``), merged
  across tasks; ``accuracy`` bounds the rank error by ``1 / accuracy``.
* Heavy hitters use Misra-Gries summaries: each task keeps at most ``k``
  counters, folding its rows in Arrow batches, and the summaries are summed
  per key on the cluster.  Every estimate undercounts by at most
  ``rows / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, group: Sequence[str], item: str, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct non-null ``item`` values per group, as ``est_keys`` (DOUBLE)."""
    return df.groupBy(*group).agg(
        F.approx_count_distinct(item, relative_sd).cast("double").alias("est_keys")
    )


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: Column | str,
    quantiles: dict[str, float],
    accuracy: int = 10_000,
    extra: Sequence = (),
) -> DataFrame:
    """Estimated quantiles of ``value`` per group, one column per name in ``quantiles``."""
    qs = list(quantiles.values())
    est = F.percentile_approx(value, qs, accuracy)
    agg = df.groupBy(*group).agg(est.alias("_q"), *extra)
    cols = [F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(quantiles)]
    return agg.select(*group, *[c for c in agg.columns if c not in (*group, "_q")], *cols)


def heavy_hitters(
    df: DataFrame, item: str, min_share: float = 0.01, error_share: float = 0.0005
) -> DataFrame:
    """Items with at least ``min_share`` of non-null rows, with estimated counts ``est_n``.

    ``k = ceil(1 / error_share)`` counters per task bound the undercount of
    every estimate by ``error_share`` of all rows.  An item is reported when
    its estimate reaches ``min_share - error_share``, so every item at or
    above ``min_share`` is reported and none below ``min_share - error_share``.
    Only the counters leave each task; the estimate of an item is the sum of
    its counters over tasks.
    """
    import math

    k = math.ceil(1 / error_share)
    keyed = df.where(F.col(item).isNotNull()).select(item)
    schema = f"`{item}` {keyed.schema[item].dataType.simpleString()}, est_n BIGINT"

    # Defined here so that it travels to the Python workers with the plan.
    def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            counts = batch[item].value_counts(dropna=True)
            merged = counters.add(counts, fill_value=0).astype("int64")
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            counters = merged
        yield pd.DataFrame({item: counters.index.astype(object), "est_n": counters.values.astype("int64")})
        # the null item holds the number of rows, so that the total needs no second pass
        yield pd.DataFrame({item: pd.Series([None], dtype=object), "est_n": [rows]})

    summaries = keyed.mapInPandas(misra_gries, schema)
    estimates = summaries.groupBy(item).agg(F.sum("est_n").cast("bigint").alias("est_n"))
    total = estimates.where(F.col(item).isNull()).agg(F.max("est_n")).scalar()
    kept = F.col(item).isNotNull() & (F.col("est_n") >= total * F.lit(min_share - error_share))
    return estimates.where(kept).select(item, "est_n")
