"""Reproducible shuffle of a corpus into shards of equal row counts.

Every document gets a global row number, a Feistel permutation of all row
numbers gives its place in the shuffled corpus, and the place alone gives
shard and slot: ``shard = place mod shards`` and ``slot = place div shards``.
Shard sizes differ by one row at most and slots have no gaps.  The same rows
and seed give the same shuffle on any cluster.

Row numbers follow a hash of the document's id.  Hash ranges split the rows
evenly over many buckets, so rows are only ranked within a bucket and no task
sees them all; a running total over the fixed number of buckets does the rest.

Defined results for odd rows: a null text has no bytes and the checksum 0; a
null id is a key like any other; equal rows all keep a place of their own (it
does not matter which gets which); an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table, stored

BUCKETS = 4096
ROUNDS = 4
WALKS = 16


def feistel_place(number: Column, rows: Column, seed: int) -> Column:
    """Position of row ``number`` among ``rows`` shuffled rows; a bijection on 0..rows-1.

    The number is split into two digits of bases ``a`` and ``b``, with ``a * b``
    just above ``rows``.  Each round adds a keyed hash of one digit to the other.
    A result beyond the last row walks on through the permutation until it
    falls inside.  Fewer than ``sqrt(rows) + 1`` of the places lie outside, so
    walks of more than a few steps do not occur: with 256 rows or fewer 16
    steps always suffice, and above that the chance to need more is below 1e-19.
    """
    a = F.ceil(F.sqrt(rows.cast("double"))).cast("long")
    b = F.ceil(rows / a).cast("long")

    def one_round(digits: Column, step: Column) -> Column:
        left, right = digits["l"], digits["r"]
        to_left = (left + F.pmod(F.xxhash64(right, step, F.lit(seed)), a)) % a
        to_right = (right + F.pmod(F.xxhash64(left, step, F.lit(seed)), b)) % b
        even = step % 2 == 0
        return F.struct(F.when(even, to_left).otherwise(left).alias("l"), F.when(even, right).otherwise(to_right).alias("r"))

    def mixed(place: Column) -> Column:
        digits = F.struct(F.floor(place / b).cast("long").alias("l"), (place % b).alias("r"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), digits, one_round, lambda d: d["l"] * b + d["r"])

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(WALKS)),
        mixed(number),
        lambda place, _: F.when(place < rows, place).otherwise(mixed(place)),
    )


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", ties: tuple[str, ...] = (), seed: int = 7) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``; all columns are shuffled once, so pass only those needed.

    ``ties`` are further columns that order rows with equal keys.
    """
    hashed = F.xxhash64(F.col(key), *[F.col(c) for c in ties])
    numbered = stored(
        rows.withColumn("_hash", hashed)
        .withColumn("_bucket", F.shiftrightunsigned("_hash", 52).cast("int"))
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", key, *ties)) - 1),
        "numbered-rows",
    )
    counts = numbered.groupBy("_bucket").agg(F.count("*").alias("n"))
    # one row for each of the 4096 buckets at most, whatever the input
    before = F.coalesce(F.sum("n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_bucket", before.alias("_start"), F.sum("n").over(Window.partitionBy()).alias("_rows"))
    place = feistel_place(F.col("_start") + F.col("_rank"), F.col("_rows"), seed)
    return (
        numbered.join(F.broadcast(starts), "_bucket")
        .withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_hash", "_bucket", "_rank", "_start", "_rows", "_place")
    )


def write_shards(documents: DataFrame, shards: int, path: str, key: str = "doc_id", ties: tuple[str, ...] = ("text",), seed: int = 7) -> None:
    """Write ``documents`` as one folder per shard, rows of each file in slot order.

    The documents themselves are numbered, so each is written once, whatever its key.
    """
    placed = assign_shards(documents, shards, key, ties, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document over 8 shards, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(rows, 8, ties=("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
