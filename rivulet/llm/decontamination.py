"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

Texts are read as words: runs of letters, digits and all characters beyond
ASCII, with A-Z in lower case.  A pattern is a window of 10 consecutive words of
an item; a shorter item is one pattern.  The search looks at the last two words
of a possible occurrence.  A shift table says how far the window can move on
when these words stand elsewhere in every pattern or in none, so most words are
never looked at.  Where the shift is zero, the bucket of these two words holds
the patterns that end so, and direct comparison confirms an occurrence.

The items are a stated query set: they are sent to the tasks in blocks of at
most ``PATTERNS`` patterns, and every document meets every block.

Defined results for odd rows: a null or empty text has no words and no hits; a
null or empty item matches nothing; an item without id marks words but is not
listed; an empty benchmark leaves all documents clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import packed, read_table, stored, unpacked

WINDOW = 10
PATTERNS = 400_000
#: bytes of a word in lower case, and a space for every other byte
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if text else []


class PhraseTable:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}

    def add(self, pattern: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        items = self.ending.setdefault(pattern[-self.block :], {}).setdefault(pattern, set())
        if item is not None:
            items.add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(position of its last word plus one, items) of every occurrence."""
        shift, block, length = self.shift, self.block, self.length
        furthest = length - block + 1
        end, last = length, len(words)
        while end <= last:
            key = tuple(words[end - block : end])
            step = shift.get(key, furthest)
            if step == 0:
                items = self.ending[key].get(tuple(words[end - length : end]))
                if items is not None:
                    yield end, items
                step = 1
            end += step


def phrase_tables(items: list[tuple[object, str | None]], window: int = WINDOW) -> list[PhraseTable]:
    tables: dict[int, PhraseTable] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if length:
            table = tables.setdefault(length, PhraseTable(length))
            for start in range(len(words) - length + 1):
                table.add(tuple(words[start : start + length]), None if item is None else str(item))
    return list(tables.values())


def _searched(items: list, window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = phrase_tables(items.value, window)
        for batch in batches:
            counts, hits, found = [], [], []
            earlier = zip(batch.column("hit_words").to_pylist(), batch.column("hit_items").to_pylist(), strict=True)
            for text, (marked, listed) in zip(batch.column("text"), earlier, strict=True):
                words = words_of(text.as_py())
                marks, names = set(marked), set(listed)
                for table in tables:
                    for end, matched in table.search(words):
                        marks.update(range(end - table.length, end))
                        names |= matched
                counts.append(len(words))
                hits.append(sorted(marks))
                found.append(sorted(names))
            new = {"n_words": pa.array(counts, pa.int64()), "hit_words": pa.array(hits, pa.list_(pa.int32())), "hit_items": pa.array(found, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    return search


def with_benchmark_hits(texts: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``texts`` with ``n_words``, the positions ``hit_words`` and the ids ``hit_items``.

    ``items`` has ``item_id`` and ``text``.
    """
    spark = texts.sparkSession
    found = texts.withColumns(
        {"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"), "hit_items": F.array().cast("array<string>")}
    )
    patterns = items.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] or 0
    blocks = max(1, -(-patterns // PATTERNS))
    deal = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = [(r["item_id"], r["text"]) for r in items.filter(deal == block).select("item_id", "text").collect()]
        found = found.mapInArrow(_searched(spark.sparkContext.broadcast(rows), window), found.schema)
        if block + 1 < blocks:  # so that a task holds the tables of one block only
            found = stored(found, "benchmark-hits")
    return found


def clean_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that hold a passage of an item, however short the item is."""
    return unpacked(with_benchmark_hits(packed(documents, "text"), items).filter(F.size("hit_words") == 0))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(texts, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
