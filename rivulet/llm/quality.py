"""Quality rules with thresholds that adapt to each language and source.

Fixed cut-offs misjudge sources whose normal text looks unusual.  Here every
document is measured, quantile sketches of each measure are built per language
and source, and a document is rejected when a measure lies far outside the
middle half of its own group.  Sketches of small groups say little, so a group's
quartiles are averaged with those of its language, which count as ``BORROWED``
documents, and these likewise with the quartiles of the whole corpus: the larger a
group, the more it stands for itself.  Sketches merge in any order and have
a bounded size, so a source with a third of all rows costs no more than others.

Two base rules hold everywhere: fewer than 50 words, or more than half of the
words inside three-word windows that the text repeats.

Defined results for odd rows: a null or empty text has no words and fails the
base rules; null languages and sources form groups of their own; equal rows get
equal verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import packed, read_table, stored, unpacked

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
BORROWED = 200
MAX_REPEATED = 0.5
SKETCH_K = 200
#: measure -> least distance above the upper quartile that counts as far
SPREAD = {"symbol_share": 0.10, "line_share": 0.05, "repeat_share": 0.35, "shout_share": 0.25, "mean_length": 2.5}
#: measures that are also too low at such a distance below the lower quartile
TWO_SIDED = ("mean_length",)
FENCE = 3.0


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with their counts: words, characters, symbols, repeated lines and words."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)
    split = documents.withColumns({"_words": F.array_remove(F.split("text", SPACE), ""), "_lines": lines})
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    n = F.size("_words")
    split = split.withColumn("_windows", F.when(n >= 3, F.slice(windows, F.lit(1), F.greatest(n - 2, F.lit(0)))))
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _words_in_repeats(F.col("_windows"))),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    has_text = F.col("text").isNotNull()
    return split.withColumns(
        {c: F.coalesce(F.when(has_text, e), F.lit(0)).cast("long") for c, e in counts.items()}
    ).drop("_words", "_lines", "_windows")


def _words_in_repeats(windows: Column) -> Column:
    """Number of words covered by windows that occur twice or more."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.transform(
        F.array(placed),
        lambda p: F.filter(p, lambda x, j: F.get(p, j - 1)["h"].eqNullSafe(x["h"]) | F.get(p, j + 1)["h"].eqNullSafe(x["h"])),
    )[0]
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / words,
        "line_share": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "shout_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "mean_length": F.col("word_chars") / words,
    }


def _merged(groups: DataFrame, *keys: str) -> DataFrame:
    return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in SPREAD])


def adaptive_limits(counted: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure, per language and source.

    ``counted`` is the result of :func:`measured`.  One small row per group.
    """
    fair = counted.filter(F.col("n_words") >= MIN_WORDS).select("lang", "source", *[e.alias(m) for m, e in _measures().items()])
    groups = stored(
        fair.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in SPREAD]
        ),
        "quality-sketches",
    )
    by_lang, overall = _merged(groups, "lang").alias("l"), _merged(groups).alias("a")
    g = groups.alias("g")
    joined = g.join(by_lang, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(overall))  # one row
    def quartile(measure: str, share: float) -> Column:
        """Of the group, drawn towards that of its language, and this towards that of all documents."""
        own, of_lang, of_all = (F.kll_sketch_get_quantile_double(f"{table}.{measure}", F.lit(share)) for table in "gla")
        wider = (F.col("l.n") * of_lang + BORROWED * of_all) / (F.col("l.n") + BORROWED)
        return (F.col("g.n") * own + BORROWED * wider) / (F.col("g.n") + BORROWED)

    quartiles = [quartile(m, q).alias(f"{m}_{q}") for m in SPREAD for q in (0.25, 0.75)]
    chosen = joined.select("g.lang", "g.source", *quartiles)
    limits = {}
    for m, least in SPREAD.items():
        low, high = F.col(f"`{m}_0.25`"), F.col(f"`{m}_0.75`")
        reach = F.greatest((high - low) * FENCE, F.lit(least))
        limits[f"{m}_low"] = low - reach if m in TWO_SIDED else F.lit(float("-inf"))
        limits[f"{m}_high"] = high + reach
    return stored(chosen.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[e.alias(c) for c, e in limits.items()]), "quality-limits")


def judged(counted: DataFrame) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``; it is read twice, so store it first."""
    limits = adaptive_limits(counted)
    inside = F.lit(True)
    for m, value in _measures().items():
        inside = inside & value.between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    same_group = counted["lang"].eqNullSafe(limits["_lang"]) & counted["source"].eqNullSafe(limits["_source"])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        counted.join(limits, same_group, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(inside, F.lit(False)))
        .drop(*limits.columns)
    )


def good_documents(documents: DataFrame) -> DataFrame:
    """Only the documents that pass, with their own columns."""
    counted = measured(packed(documents, "text", "lang", "source")).drop("text")
    return unpacked(judged(stored(counted, "measured-documents")).filter("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    counted = measured(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"
    )
    return judged(stored(counted, "document-measures")).drop("lang", "source", "n_capitals")
