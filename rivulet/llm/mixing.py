"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A long document takes words that
could come from several others, so documents of twice the length are wanted
``2 ** -FADING`` times as often; the documents of a source together are wanted as
often as its target needs.  The whole part of that number is allocated for
certain, the fraction is the inclusion probability ``p``.  Every document draws a
uniform number ``u`` from a hash of its id and is ranked by its random odds divided
by its inclusion odds, ``(u / (1 - u)) / (p / (1 - p))``.  Documents are taken in
that order until the source's remaining words are reached, so the size of the
sample is fixed while chances stay as wanted.

A source may hold a third of all rows.  Its ranks are therefore counted into
buckets first; only the one bucket in which the target is reached is put in
order, and the result is a cut-off rank per source that every row is compared
with.  The draw depends on nothing but id and seed, so reruns agree.

Defined results for odd rows: a null or empty text has size 0 and takes no
words; a null source is a source of its own, ordered last; rows with equal ids
in a source draw the same number and are taken or left together; an empty
table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import packed, read_table, stored, unpacked

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
FADING = 0.25
BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> list[tuple[str | None, int, float]]:
    """(source, size, target) of each source, from its total size.

    Sources in code point order, null last, have the repeating ``weights`` and
    share ``share`` times all words.  A target stops at ``most`` times its
    source; the excess goes to the others by weight until none is above.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {i: weights[i % len(weights)] for i in range(len(ordered))}
    left, target, open_ = share * sum(n for _, n in ordered), {}, set(weight)
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] >= most * ordered[i][1]}
        if not full:
            target |= {i: unit * weight[i] for i in open_}
            break
        target |= {i: float(most * ordered[i][1]) for i in full}
        left -= sum(target[i] for i in full)
        open_ -= full
    return [(s, n, target[i]) for i, (s, n) in enumerate(ordered)]


def wanted_copies(words: dict[int, int], target: float, most: int = MOST_COPIES) -> dict[int, float]:
    """How often documents of each length class are wanted, so that their ``words`` add up to ``target``.

    Class ``c`` holds documents of ``2 ** c`` words up to twice as many.  No class
    is wanted more than ``most`` times; what is beyond that goes to the others.
    """
    wanted: dict[int, float] = {}
    left, open_ = target, set(words)
    while open_:
        total = sum(words[c] * 2 ** (-FADING * c) for c in open_)
        unit = left / total if total else 0.0
        full = {c for c in open_ if unit * 2 ** (-FADING * c) >= most}
        if not full:
            return wanted | {c: unit * 2 ** (-FADING * c) for c in open_}
        wanted |= dict.fromkeys(full, float(most))
        left = max(0.0, left - most * sum(words[c] for c in full))
        open_ -= full
    return wanted


def _length_class(size: Column) -> Column:
    return F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def _rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 without changing the order."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double") + 0.5) / float(2**53)
    ratio = (u / (1 - u)) / (chance / (1 - chance))
    return F.when(chance > 0, ratio / (1 + ratio)).otherwise(F.lit(1.0))


PLAN = "source string, length_class int, source_size long, target double, certain int, chance double, rest double"


def plan_mix(sized: DataFrame, key: str = "doc_id", seed: int = 11, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """One row per source and length class: the source's size and target, certain copies, inclusion chance and cut-off rank.

    ``sized`` has ``key``, ``source`` and ``size`` and is read three times, so
    store it first.  Sources are few against documents: a row for each of their
    classes, 40 at most, passes through the driver to settle the targets.
    """
    words: dict[str | None, dict[int, int]] = {}
    for r in sized.groupBy("source", _length_class(F.col("size")).alias("c")).agg(F.sum("size").alias("n")).collect():
        words.setdefault(r["source"], {})[r["c"]] = r["n"]
    planned = []
    for source, size, target in source_targets([(s, sum(c.values())) for s, c in words.items()], weights, share, most):
        copies = {c: (int(w + 1e-12), w) for c, w in wanted_copies(words[source], target, most).items()}
        rest = max(0.0, target - sum(whole * words[source][c] for c, (whole, _) in copies.items()))
        planned += [(source, c, size, target, whole, max(0.0, w - whole), rest) for c, (whole, w) in copies.items()]
    plan = F.broadcast(sized.sparkSession.createDataFrame(planned, PLAN))  # has passed through the driver, so it fits
    ranked = sized.join(plan, sized["source"].eqNullSafe(plan["source"]) & (_length_class(sized["size"]) == plan["length_class"])).select(
        plan["source"], "size", "rest", _rank(F.col(key), F.col("chance"), seed).alias("rank")
    )
    ranked = ranked.filter("rank < 1")  # others have no chance beyond their certain copies
    ranked = ranked.withColumn("bucket", F.least(F.floor(F.col("rank") * BUCKETS), F.lit(BUCKETS - 1)).cast("int"))
    by_rank = Window.partitionBy("source").orderBy("bucket")
    filled = ranked.groupBy("source", "rest", "bucket").agg(F.sum("size").alias("n"))
    reached = filled.withColumn("upto", F.sum("n").over(by_rank)).withColumn("before", F.col("upto") - F.col("n"))
    last = reached.filter((F.col("before") < F.col("rest")) & (F.col("upto") >= F.col("rest"))).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), "before"
    )
    # within that bucket a document is taken if at least half of it fits
    order = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    cut = (
        ranked.join(last, ranked["source"].eqNullSafe(last["s"]) & (ranked["bucket"] == last["b"]))
        .groupBy("source", "rest", "before", "bucket", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(order))
        .groupBy("source", "bucket")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("rank"))).alias("cut"))
        .select(F.col("source").alias("s"), F.coalesce("cut", (F.col("bucket") / BUCKETS) - 1e-12).alias("cut"))
    )
    return plan.join(cut, plan["source"].eqNullSafe(cut["s"]), "left").select(
        plan["source"], "length_class", "source_size", "target", "certain", "chance",
        F.when((F.col("rest") <= 0) | (F.col("chance") <= 0), F.lit(-1.0)).otherwise(F.coalesce("cut", F.lit(2.0))).alias("cut"),
    )


def with_copies(documents: DataFrame, plan: DataFrame, key: str = "doc_id", size: str = "size", seed: int = 11) -> DataFrame:
    """``documents`` with ``copies``, how often the mix takes each, and its source's figures."""
    p = F.broadcast(plan.withColumnRenamed("source", "_source"))  # a few rows per source
    drawn = ((F.col("chance") > 0) & (_rank(F.col(key), F.col("chance"), seed) <= F.col("cut"))).cast("int")
    return (
        documents.join(p, documents["source"].eqNullSafe(p["_source"]) & (_length_class(documents[size]) == p["length_class"]))
        .withColumn("copies", F.col("certain") + drawn)
        .drop("_source", "length_class", "certain", "chance", "cut")
    )


def sized_documents(documents: DataFrame) -> DataFrame:
    """Id, source and number of words of each document, stored."""
    return stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    sized = packed(documents, "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = with_copies(sized, plan_mix(sized_documents(documents)))
    return unpacked(taken.filter("copies > 0").select("_document", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    sized = sized_documents(read_table(spark, tables_dir, "documents"))
    return with_copies(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
