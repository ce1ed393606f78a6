"""Encode documents as token ids and store them with a fixed number of bits per id.

An id takes the fewest bits that hold the vocabulary, 16 for 50,257 entries.
The output is a Parquet table whose rows are packs of whole documents in
ascending id order.  In a pack, ids lie in blocks of ``BLOCK`` ids; every block
starts on a byte, and ``offsets`` lists where.  Any range of ids is therefore
read by unpacking only the blocks it touches, with numpy and without loops.

Spark writes and commits the files, so packs may lie on any storage that the
cluster uses, and a lost executor repeats only its own tasks.

A special token's string in a text becomes that token, as the tokenizer file has it.

Defined results for odd rows: a null or empty text is one end id; equal ids keep
one entry each, ordered by text; an empty table gives an empty output.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.tables import read_table
from rivulet.llm.words import cut_words, lots, shrink
from rivulet.session import job_folder

BLOCK = 4096
PACK_IDS = 262_144
#: how a byte-level tokenizer cuts a text before it merges letters
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: the letter for each byte in a byte-level vocabulary: itself where it is printable, else the next one from U+0100 on
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: chr(b) for b in _PRINTED} | {b: chr(0x100 + i) for i, b in enumerate(sorted({*range(256)} - _PRINTED))}
PACKS = "part int, pack int, first_id long, bits int, doc_ids array<long>, ends array<long>, offsets array<long>, packed binary"


def pack_ids(ids: np.ndarray, bits: int) -> tuple[bytes, list[int]]:
    """Packed ids and the byte offset of each block."""
    parts = []
    for start in range(0, len(ids), BLOCK):
        block = np.ascontiguousarray(ids[start : start + BLOCK], "<u4")
        octets = block.view(np.uint8).reshape(-1, 4)
        if bits % 8 == 0:
            parts.append(octets[:, : bits // 8].tobytes())
        else:
            parts.append(np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes())
    return b"".join(parts), np.cumsum([0, *map(len, parts[:-1])]).tolist() if parts else []


def unpack_ids(packed: bytes, bits: int, offsets: list[int], start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a pack, from the blocks they lie in."""
    if start >= end:
        return np.empty(0, "<u4")
    first, last = start // BLOCK, (end - 1) // BLOCK
    found = []
    for block in range(first, last + 1):
        stop = offsets[block + 1] if block + 1 < len(offsets) else len(packed)
        octets = np.frombuffer(packed, np.uint8, stop - offsets[block], offsets[block])
        if bits % 8 == 0:
            wide = np.zeros((len(octets) * 8 // bits, 4), np.uint8)
            wide[:, : bits // 8] = octets.reshape(-1, bits // 8)
        else:
            flat = np.unpackbits(octets, bitorder="little")
            one = np.zeros((len(flat) // bits, 32), np.uint8)
            one[:, :bits] = flat[: len(one) * bits].reshape(-1, bits)
            wide = np.packbits(one, axis=1, bitorder="little")
        found.append(wide.reshape(-1).view("<u4"))
    return np.concatenate(found)[start - first * BLOCK : end - first * BLOCK]


class Remembered(dict):
    """Bytes by text; what is missing is worked out by ``find`` and kept."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, text: str) -> bytes:
        self[text] = found = self.find(text)
        return found


class WordEncoder:
    """Encodes many texts with a byte-level BPE tokenizer, each distinct word once."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "$^").search
        merge, cut = tokenizer.model.tokenize, regex.compile(WORDS).findall

        def merged(piece: str) -> bytes:
            return array("I", [t.id for t in merge(piece.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()

        def encoded(word: str) -> bytes:
            if special(word):
                return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            return b"".join(map(self.pieces.__getitem__, cut(word)))

        self.pieces, self.words = Remembered(merged), Remembered(encoded)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null is an empty one."""
        found = cut_words(texts)
        first, starts = found.places[found.starts[:-1]], found.starts[:-1]
        # all words but the first of a text have a space before them
        distinct = pa.concat_arrays([pc.binary_join_element_wise("", found.distinct, " "), found.distinct.take(pa.array(first))]).to_pylist()
        places = found.places.copy()
        places[starts] = len(found.distinct) + np.arange(len(first))
        ids = found._replace(places=places).joined(list(map(self.words.__getitem__, distinct)), "<u4")
        shrink(self.pieces)
        shrink(self.words)
        return [i for _, i in sorted(zip(found.order, ids, strict=True), key=itemgetter(0))]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(tokenizer_json)


def _packs(tokenizer_json, end_id: int, bits: int):
    end = np.array([end_id], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json.value)
        part, number, first = TaskContext.get().partitionId(), 0, 0
        ids: list[np.ndarray] = []
        docs: list[int | None] = []
        ends: list[int] = []

        def row() -> pa.RecordBatch:
            packed, offsets = pack_ids(np.concatenate(ids), bits)
            values = [part, number, first, bits, docs, ends, offsets, packed]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in PACKS.split(", ")])

        for some in lots(batches):
            for doc, encoded in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text")), strict=True):
                ids += [encoded, end]
                docs.append(doc)
                ends.append((ends[-1] if ends else 0) + len(encoded) + 1)
                if ends[-1] >= PACK_IDS:
                    yield row()
                    number, first = number + 1, first + ends[-1]
                    ids, docs, ends = [], [], []
        if docs:
            yield row()
        # an idle worker keeps its words, but not the memory of the texts
        pa.default_memory_pool().release_unused()

    return pack


def write_token_packs(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``documents`` and write their packs to ``path`` in ascending id order."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    largest = max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered.mapInArrow(_packs(shared, end_id, max(1, largest.bit_length())), PACKS).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            starts = [0, *row["ends"][:-1]]
            ids = unpack_ids(row["packed"], row["bits"], row["offsets"], 0, row["ends"][-1])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, row["ends"], strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["before"] + a for a in starts], pa.int64()),
                    "n_tokens": pa.array([b - a for a, b in zip(starts, row["ends"], strict=True)], pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of each document, read from the packs in ``path``."""
    packs = spark.read.schema(PACKS).parquet(path)
    totals = packs.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    # one row for each written part, far fewer than documents
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(totals.select("part", before.alias("part_start")))
    placed = packs.join(starts, "part").withColumn("before", F.col("part_start") + F.col("first_id"))
    return placed.select("before", "bits", "doc_ids", "ends", "offsets", "packed").mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokenized(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token packs in the shared folder and read their index back."""
    spark = documents.sparkSession
    path = job_folder(spark, "token-packs")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_packs(documents, path, os.path.join(folder, "byte_bpe_50k.json"), end_id=2)
    return read_token_index(spark, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the packed files."""
    return tokenized(read_table(spark, tables_dir, "documents"))
