"""Align the tokens of two tokenizers over the same text.

A text is encoded by a byte-level tokenizer (A) and by a piece model (B), neither of
which joins words, so each distinct word is aligned once.  The
running sums of the tokens' byte lengths say where each token ends.  Two
dictionaries lead from an end to the number of tokens up to it; the ends in both
are the places where the tokenizations meet, and in order they cut both lists of
ids into groups that cover the same bytes.  The two tokens that end at such a
place are linked.

How often a link occurs in the whole corpus says how good it is.  Documents are
therefore stored in blocks of about ``BLOCK`` links.  Each block counts its own
links, the counts of one pair of ids are summed over the blocks, and the sums go
back to the blocks that hold the pair.  No pair occurs more than once in a block,
so even the commonest takes a small share of the shuffled rows, and what a block
gets back is never larger than the block.

Defined results for odd rows: a text that is null or empty, or that a tokenizer
doesn't keep byte by byte, has no tokens; equal rows get equal results; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rivulet.llm.tables import read_table, stored
from rivulet.llm.token_output import BYTE_LETTERS, WORDS
from rivulet.llm.words import cut_words, lots, shrink

BLOCK = 200_000
#: bytes of text that are aligned together; what is found takes several times as much
TOGETHER = 6_000_000
SPACE_MARK = "▁"


Group = tuple[list[int], list[int]]
#: figures of a text without tokens
NOTHING = (0, 0, "", np.empty(0, np.int64))


@lru_cache(maxsize=1)
def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a tokenizer file; one for each Python worker.

    The vocabulary of such a file is in the order of its merges.
    """
    content = json.loads(tokenizer_json)
    byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class TokenAligner:
    """Encodes texts with a byte-level tokenizer and a piece model and finds where their tokens meet."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        self.byte_level = byte_level_encoding(byte_level_json)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        self.a_lengths = [0] * (self.byte_level.max_token_value + 1)
        for token in self.byte_level.token_byte_values():
            self.a_lengths[self.byte_level.encode_single_token(token)] = len(token)
        self.b_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.pieces.IsByte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in ((i, self.pieces.IdToPiece(i)) for i in range(self.pieces.GetPieceSize()))
        ]
        self.b_lengths = list(map(len, self.b_bytes))
        self.space = self.pieces.PieceToId(SPACE_MARK)
        self.names = list(map(str, range(max(len(self.a_lengths), len(self.b_bytes)))))
        self.words: dict[str, tuple[int, int, bytes, bytes]] = {}

    def groups(self, texts: list[str]) -> Iterator[list[Group]]:
        """Ids of A and B that cover the same bytes of each text and the space before it, group by group.

        There are none if B doesn't keep the text byte by byte; A always does.
        """
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1), strict=True):
            whole, b = f" {text}", b or [self.space]
            if b"".join(map(self.b_bytes.__getitem__, b)) != whole.encode():
                yield []
                continue
            a = self.byte_level.encode_ordinary(whole)
            a_at = dict(zip(accumulate(map(self.a_lengths.__getitem__, a)), count(1), strict=False))
            b_at = dict(zip(accumulate(map(self.b_lengths.__getitem__, b)), count(1), strict=False))
            found, i, j = [], 0, 0
            for end in sorted(a_at.keys() & b_at.keys()):
                k, m = a_at[end], b_at[end]
                found.append((a[i:k], b[j:m]))
                i, j = k, m
            yield found

    def _learn(self, words: list[str]) -> None:
        size, names = len(self.a_lengths), self.names
        for word, groups in zip(words, self.groups(words), strict=True):
            n_a, n_b, listed, links = 0, 0, [], []
            for a, b in groups:
                n_a += len(a)
                n_b += len(b)
                # most groups are one token of each
                listed.append(f"{names[a[0]] if len(a) == 1 else ','.join([names[i] for i in a])}|{names[b[0]] if len(b) == 1 else ','.join([names[i] for i in b])};")
                links.append(b[-1] * size + a[-1])
            self.words[word] = (n_a, n_b, "".join(listed).encode(), array("q", links).tobytes())

    def figures(self, texts: pa.Array) -> list[tuple[int, int, str, np.ndarray]]:
        """Tokens of A and of B, digest of the groups, and links of each text.

        A link is one number: the id of B times the size of A's vocabulary, plus the id of A.
        """
        found = cut_words(texts)
        distinct = found.distinct.to_pylist()
        new = [w for w in distinct if w not in self.words]
        for start in range(0, len(new), 10_000):
            self._learn(new[start : start + 10_000])
        n_a, n_b, listed, links = zip(*map(self.words.__getitem__, distinct), strict=True) if distinct else [()] * 4
        n_a, n_b = np.array(n_a, np.int64)[found.places], np.array(n_b, np.int64)[found.places]
        starts = found.starts[:-1]
        whole = np.minimum.reduceat(n_a, starts) > 0
        rows = zip(found.order, whole.tolist(), np.add.reduceat(n_a, starts).tolist(), np.add.reduceat(n_b, starts).tolist(), found.joined(listed, "u1"), found.joined(links, "<i8"), strict=True)
        empty = np.equal(pc.fill_null(pc.binary_length(texts), 0), 0)
        figures = [NOTHING] * len(texts)
        for place, kept, a, b, groups, pairs in rows:
            if kept and not empty[place]:
                figures[place] = (a, b, hashlib.sha256(groups[:-1]).hexdigest(), pairs)
        shrink(self.words, 0.4)
        return figures


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> TokenAligner:
    """One aligner for each Python worker."""
    return TokenAligner(byte_level_json, piece_model)


class Tokenizers(NamedTuple):
    """Contents of the two tokenizer files."""

    byte_level_json: str
    piece_model: bytes


def read_tokenizers(folder: str) -> Tokenizers:
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as byte_level, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as pieces:
        return Tokenizers(byte_level.read(), pieces.read())


def aligned_groups(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(doc_id, groups): the ids of both tokenizers that cover the same bytes of each text."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)
    ids = pa.list_(pa.int32())
    groups = pa.list_(pa.struct([("a", ids), ("b", ids)]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in lots(batches, TOGETHER):
            texts = batch.column("text").to_pylist()
            found = [[{"a": a, "b": b} for a, b in pairs] if text else [] for text, pairs in zip(texts, aligner.groups([t or "" for t in texts]), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, groups)], ["doc_id", "groups"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(align, f"doc_id {id_type}, groups array<struct<a:array<int>,b:array<int>>>")


def _blocks(shared):
    """Documents in blocks: figures of each, the pairs that occur and how often, and the place of each link among them."""
    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "counts", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        part, number = TaskContext.get().partitionId(), 0
        rows: list[tuple] = []
        links: list[np.ndarray] = []
        waiting, id_type = 0, pa.int64()

        def block() -> pa.RecordBatch:
            kinds = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array([list(values)], pa.list_(kind)) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            key = pa.array([part << 32 | number], pa.int64())
            pairs, places, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            found = [pa.array([v], pa.list_(pa.int64())) for v in (pairs, counts)]
            return pa.RecordBatch.from_arrays([key, *columns, *found, pa.array([places.astype("<u4").tobytes()], pa.binary())], names)

        for batch in lots(batches, TOGETHER):
            id_type = batch.column("doc_id").type
            for doc, (n_a, n_b, digest, pairs) in zip(batch.column("doc_id").to_pylist(), aligner.figures(batch.column("text")), strict=True):
                rows.append((doc, n_a, n_b, len(pairs), digest))
                links.append(pairs)
                waiting += len(pairs) + 1
                if waiting >= BLOCK:
                    yield block()
                    rows, links, waiting, number = [], [], 0, number + 1
        if rows:
            yield block()
        # the next task starts anew: most of what it needs is in its own texts, and the JVM needs the memory meanwhile
        aligner.words.clear()
        pa.default_memory_pool().release_unused()

    return align


def _judged(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """Figures of the documents of a block, with the counts of their links added up from those of its ``pairs``."""
    order = np.argsort(pairs.column("pair").to_numpy())
    places = np.frombuffer(block.column("links")[0].as_buffer(), "<u4")
    docs = {c: block.column(c).combine_chunks().flatten() for c in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
    ends = np.cumsum(docs["n_groups"].to_numpy())
    for name, column in (("n_best", "best"), ("count_sum", "count")):
        total = np.append(0, np.cumsum(pairs.column(column).to_numpy()[order][places], dtype=np.int64))
        docs[name] = pa.array(total[ends] - total[np.append(0, ends[:-1])], pa.int64())
    docs["n_links"] = docs["n_groups"]
    return pa.table(docs).select([c.split()[0] for c in FIGURES.split(", ")])


FIGURES = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def alignment_figures(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Tokens, groups and links of each document, and how common its links are in all ``documents``.

    ``n_best`` counts the links that are the commonest, ties included, of their
    id of B; ``count_sum`` adds up how often each link occurs in the corpus.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = (
        f"block long, doc_id array<{id_type}>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
        "pairs array<long>, counts array<long>, links binary"
    )
    blocks = stored(documents.select("doc_id", "text").mapInArrow(_blocks(shared), columns), "aligned-blocks")

    pairs = blocks.select("block", F.explode(F.arrays_zip(F.col("pairs").alias("pair"), F.col("counts").alias("n"))).alias("p")).select("block", "p.*")
    counts = stored(pairs.select("block", "pair", F.sum("n").over(Window.partitionBy("pair")).alias("count")), "link-counts")
    id_of_b = F.floor(F.col("pair") / (byte_level_encoding(tokenizers.byte_level_json).max_token_value + 1)).cast("int")
    # one row for each id of B at most
    highest = F.broadcast(counts.groupBy(id_of_b.alias("b")).agg(F.max("count").alias("highest")))
    judged = counts.withColumn("b", id_of_b).join(highest, "b").select("block", "pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    return blocks.drop("pairs", "counts").groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(_judged, FIGURES.replace("doc_id long", f"doc_id {id_type}"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    return alignment_figures(read_table(spark, tables_dir, "documents"), read_tokenizers(os.environ["TOKENIZER_DIR"]))
